-- Readable lines carrying the exact eco-mode preference marker.
SELECT file_name, line_no, value FROM log_lines
WHERE strpos(file_name, '/') = 0 AND suffix(file_name, '.gz')
  AND strpos(value, 'Updated eco mode data fetched successfully') > 0
