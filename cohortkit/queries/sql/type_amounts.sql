-- uses: raw_values
SELECT raw_value,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(round(try_cast(bare AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
       END AS typed_value,
       row_count
FROM (SELECT *, regexp_replace(raw_value, '[$, \t-\r]', '', 'g') AS bare FROM raw_values)
WHERE raw_value IS NOT NULL AND column_name = 'amount'
