-- Line counts and the period covered, for each order file.
WITH good_files AS (
    SELECT file_name FROM ${csv_records} JOIN ${expected_headers} USING (source_table)
    WHERE source_table = 'order_csv_lines' AND is_header AND header = expected
)
SELECT file_name, file_name IN (SELECT * FROM good_files) AS header_ok,
    count(status) AS data_lines, count(*) FILTER (status = 'ok') AS loaded_rows,
    data_lines - loaded_rows AS rejected_rows,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT file_name FROM order_csv_lines)
LEFT JOIN ${order_line_outcomes} USING (file_name)
GROUP BY file_name
