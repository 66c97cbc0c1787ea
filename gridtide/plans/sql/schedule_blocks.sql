-- Preference per serial on the block grid, last line per block, carried into empty blocks.
WITH marked AS (
  SELECT file_name, line_no, value FROM log_lines
  WHERE strpos(file_name, '/') = 0 AND suffix(file_name, '.gz')
    AND strpos(value, 'Updated eco mode data fetched successfully') > 0
), fields AS (
  SELECT file_name, line_no, m.ts_text, m.serial_id, m.ready_time, TRY_CAST(m.target AS INTEGER) AS target_soc
  FROM (SELECT file_name, line_no,
               regexp_extract(value, '^\[([\p{Nd}. :]+)\].*?chid:\s([\pL\pN_]+).*?\)\s(\p{Nd}{1,2}:\p{Nd}{2}).*?int32=(\p{Nd}{1,3})',
                              ['ts_text', 'serial_id', 'ready_time', 'target']) AS m
        FROM marked)
  WHERE m.ts_text <> ''
), prefs AS (
  SELECT file_name, line_no,
         timezone('UTC', try_strptime(regexp_replace(ts_text, ' +', ' ', 'g'), '%d.%m.%Y %H:%M:%S')) AS at,
         serial_id, ready_time, target_soc
  FROM fields
  WHERE regexp_full_match(ts_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_strptime(regexp_replace(ts_text, ' +', ' ', 'g'), '%d.%m.%Y %H:%M:%S') IS NOT NULL
), pb AS (
  SELECT serial_id, b, ready_time, target_soc FROM (
    SELECT serial_id, epoch_us("at") // 900000000 AS b, ready_time, target_soc,
           row_number() OVER (PARTITION BY serial_id, epoch_us("at") // 900000000 ORDER BY "at" DESC, file_name DESC, line_no DESC) AS rn
    FROM prefs) WHERE rn = 1
), span AS (SELECT serial_id, min(b) AS lo, max(b) AS hi FROM pb GROUP BY 1
), grid AS (SELECT serial_id, unnest(generate_series(lo, hi)) AS b FROM span)
SELECT g.serial_id, to_timestamp(g.b * 900) AS time_block,
       last_value(p.ready_time IGNORE NULLS) OVER w AS ready_time, last_value(p.target_soc IGNORE NULLS) OVER w AS target_soc
FROM grid g LEFT JOIN pb p ON p.serial_id = g.serial_id AND p.b = g.b
WINDOW w AS (PARTITION BY g.serial_id ORDER BY g.b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
