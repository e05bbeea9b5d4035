-- The lines of the order files, numbered from 1 without gaps.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line
FROM order_csv_lines
