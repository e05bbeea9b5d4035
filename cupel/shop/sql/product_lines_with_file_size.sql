-- Each line of the product files with its file's size in bytes.
SELECT line AS value, file_name,
    CAST(sum(strlen(line) + 1) OVER (PARTITION BY file_name) AS BIGINT) AS file_size
FROM product_json_lines
