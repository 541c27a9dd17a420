WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, row_number() OVER (), text FROM (SELECT DISTINCT item_id, text FROM benchmark)
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        regexp_replace(lower(text), '[^\pL\pM\pN\x20\x09-\x0D]', '', 'g'), '[\pL\pM\pN]+') AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, item, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM split, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(start)
    WHERE len(words) > 0
), items AS (
    SELECT item, shingle, count(*) OVER (PARTITION BY item) AS size
    FROM shingles WHERE item IS NOT NULL
), leaks AS (
    SELECT doc_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    GROUP BY doc_id, items.item, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id,
       count(share) > 0 AS contaminated,
       count(share)::INTEGER AS n_items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
