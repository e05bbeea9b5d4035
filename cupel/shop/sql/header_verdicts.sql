-- How each CSV file's header compares with the expected one.
WITH files AS (
    SELECT 'order_csv_lines' AS source_table, file_name FROM order_csv_lines
    UNION SELECT 'user_csv_lines', file_name FROM user_csv_lines
),
headers AS (
    SELECT source_table, file_name, coalesce(header, []) AS names, expected
    FROM files
    JOIN ${expected_headers} USING (source_table)
    LEFT JOIN (SELECT * FROM ${csv_records} WHERE is_header) USING (source_table, file_name)
)
SELECT source_table, file_name,
    CAST(len([n FOR n IN expected IF NOT list_contains(names, n)]) AS INTEGER) AS missing_names,
    CAST(len([n FOR n IN names IF NOT list_contains(expected, n)]) AS INTEGER) AS unknown_names,
    CASE
        WHEN names = expected THEN 'ok'
        WHEN missing_names = len(expected) THEN 'no_header'
        WHEN list_unique(names) < len(names) THEN 'duplicate'
        WHEN missing_names > 0 THEN 'missing'
        WHEN unknown_names > 0 THEN 'extra'
        ELSE 'reordered'
    END AS verdict
FROM headers
