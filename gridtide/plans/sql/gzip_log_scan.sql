-- Lines of finished gzip logs lying directly in the log folder.
SELECT file_name, line_no, value FROM log_lines
WHERE strpos(file_name, '/') = 0 AND suffix(file_name, '.gz')
