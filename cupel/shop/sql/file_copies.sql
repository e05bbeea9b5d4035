-- Each file with the least name among the files that have exactly its lines.
WITH lines AS (
    SELECT 'order_csv_lines' AS source_table, * FROM order_csv_lines
    UNION ALL SELECT 'user_csv_lines', * FROM user_csv_lines
    UNION ALL SELECT 'product_json_lines', * FROM product_json_lines
),
files AS (
    SELECT source_table, file_name, list(line ORDER BY line_no) AS content FROM lines GROUP BY ALL
)
SELECT source_table, file_name, len(content) AS line_count,
    min(file_name) OVER (PARTITION BY source_table, content) AS original_file,
    original_file <> file_name AS is_copy
FROM files
