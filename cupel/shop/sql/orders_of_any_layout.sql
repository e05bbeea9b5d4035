-- Order records with their fields matched by each file's own header.
WITH records AS (
    SELECT *, fields[list_position(header, 'timestamp')] AS "timestamp"
    FROM ${csv_records}
    WHERE source_table = 'order_csv_lines' AND list_contains(header, 'id') AND NOT is_header
        AND len(fields) = len(header)
)
SELECT file_name,
    try_cast(regexp_extract(fields[list_position(header, 'id')], '^-?\d+$') AS BIGINT) AS id,
    try_cast(regexp_extract(fields[list_position(header, 'productid')], '^-?\d+$') AS BIGINT)
        AS productid,
    try_cast(regexp_extract(fields[list_position(header, 'price')], '^-?\d+(\.\d+)?$') AS DOUBLE)
        AS price,
    nullif(fields[list_position(header, 'product_name')], '') AS product_name,
    ${instant} AS "timestamp",
    try_cast(regexp_extract(fields[list_position(header, 'nonsense_column')], '^-?\d+$') AS BIGINT)
        AS nonsense_column,
    nullif(array_to_string([
        header[i] || '=' || fields[i] FOR i IN generate_series(1, len(header))
        IF NOT list_contains(expected, header[i]) AND list_position(header, header[i]) = i
            AND fields[i] <> ''
    ], ';'), '') AS extra_fields
FROM records JOIN ${expected_headers} USING (source_table)
