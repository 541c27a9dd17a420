-- uses: clean_texts, customer_ids, standardize_categories, type_timestamps, type_booleans
SELECT DISTINCT id.text AS interaction_id, person.text AS customer_id,
       topic.clean_value AS campaign, medium.clean_value AS channel,
       reply.typed_value AS responded, moment.typed_value AS contacted_at,
       coalesce(person.is_orphan, false) AS is_orphan_customer
FROM bronze_marketing_interactions b
LEFT JOIN clean_texts id ON id.text = b.interaction_id
LEFT JOIN customer_ids person ON person.text = b.customer_id
LEFT JOIN standardize_categories topic
    ON topic.column_name = 'campaign' AND topic.raw_value = b.campaign
LEFT JOIN standardize_categories medium
    ON medium.column_name = 'channel' AND medium.raw_value = b.channel
LEFT JOIN type_booleans reply ON reply.column_name = 'responded' AND reply.raw_value = b.responded
LEFT JOIN type_timestamps moment
    ON moment.column_name = 'contacted_at' AND moment.raw_value = b.contacted_at
