-- Each distinct raw value with its frequency, as cleaning and as profiling fold it.
-- uses: raw_cells
SELECT table_name, column_name, raw_value, count(*) AS row_count,
       lower(trim(raw_value, ' ')) AS folded,
       folded IN ('', 'nan', 'null', 'none', 'n/a') AS is_token,
       lower(regexp_replace(raw_value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS loose
FROM raw_cells
GROUP BY table_name, column_name, raw_value
