-- The non-blank CSV lines, each split into its fields and next to its file's lower-cased header.
WITH lines AS (
    SELECT 'order_csv_lines' AS source_table, * FROM order_csv_lines
    UNION ALL SELECT 'user_csv_lines', * FROM user_csv_lines
),
records AS (
    SELECT *, [
        if(
            starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
            field
        )
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE replace(line, ' ', '') <> ''
),
headers AS (
    SELECT source_table, file_name, min(line_no) AS header_line_no,
        arg_min([lower(field) FOR field IN fields], line_no) AS header
    FROM records
    GROUP BY source_table, file_name
)
SELECT *, line_no = header_line_no AS is_header
FROM records JOIN headers USING (source_table, file_name)
