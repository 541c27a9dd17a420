-- uses: ownership_segments, customer_ids
SELECT card_group, count(*) AS holders, count(*) FILTER (is_orphan) AS holders_not_in_master
FROM ownership_segments JOIN customer_ids ON text = customer_id
GROUP BY card_group
