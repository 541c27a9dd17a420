-- uses: raw_values
WITH shaped AS (
    SELECT *, CASE regexp_replace(folded, '[0-9]', '9', 'g')
                  WHEN '9999-99-99 99:99:99' THEN 'ymd_time'
                  WHEN '9999-99-99' THEN 'ymd'
                  WHEN '99/99/9999 99:99:99' THEN 'dmy_time'
                  WHEN '99/99/9999' THEN 'dmy'
                  ELSE CASE WHEN regexp_full_match(folded, '-?[0-9]{12,13}') THEN 'epoch_ms'
                            WHEN regexp_full_match(folded, '-?[0-9]{10}') THEN 'epoch_s' END
              END AS shape
    FROM raw_values
    WHERE raw_value IS NOT NULL AND (column_name = 'birth_date' OR ends_with(column_name, '_at'))
), parsed AS (
    SELECT *, CASE shape
                  WHEN 'epoch_ms' THEN make_timestamp(try_cast(folded AS BIGINT) // 1000 * 1000000)
                  WHEN 'epoch_s' THEN make_timestamp(try_cast(folded AS BIGINT) * 1000000)
                  WHEN 'ymd_time' THEN try_strptime(folded, '%Y-%m-%d %H:%M:%S')
                  WHEN 'ymd' THEN try_strptime(folded, '%Y-%m-%d')
                  WHEN 'dmy_time' THEN try_strptime(folded, '%d/%m/%Y %H:%M:%S')
                  WHEN 'dmy' THEN try_strptime(folded, '%d/%m/%Y')
              END AS moment
    FROM shaped
)
SELECT column_name, raw_value,
       CASE WHEN year(moment) >= 1 THEN moment END AS typed_value,
       CASE WHEN year(moment) >= 1 THEN shape END AS source_format,
       row_count
FROM parsed
