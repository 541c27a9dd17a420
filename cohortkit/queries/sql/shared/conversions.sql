-- Each filled date and amount: whether a plain conversion reads it, and whether cleaning loses it.
-- uses: raw_values, type_timestamps, type_amounts
WITH typed AS (
    SELECT column_name, raw_value, typed_value IS NULL AS unreadable FROM type_timestamps
    UNION ALL
    SELECT 'amount', raw_value, typed_value IS NULL FROM type_amounts
), stripped AS (
    SELECT *, regexp_replace(raw_value, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS text,
           regexp_replace(text, '[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$', '') AS day
    FROM typed JOIN raw_values USING (column_name, raw_value)
)
SELECT column_name, raw_value, row_count, unreadable AND NOT is_token AS is_lost,
       coalesce(CASE
           WHEN column_name = 'amount'
               THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?')
               THEN year(try_strptime(day, '%Y-%m-%d')) >= 1
           WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}')
               THEN year(try_strptime(day, '%d/%m/%Y')) >= 1
       END, false) AS is_plain
FROM stripped
