-- uses: pre_post_delta
FROM pre_post_delta
