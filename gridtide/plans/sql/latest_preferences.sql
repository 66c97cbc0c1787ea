-- Each serial's last preference line at or before the reference date.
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
)
SELECT file_name, line_no, "at", serial_id, ready_time, target_soc FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_id ORDER BY "at" DESC, file_name DESC, line_no DESC) AS rn
  FROM prefs WHERE "at" <= TIMESTAMPTZ '2026-03-12 00:00:00+00') WHERE rn = 1
