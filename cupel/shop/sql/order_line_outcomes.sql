-- Every order line that is neither blank nor a good header: typed if ok, else as raw text.
WITH records AS (
    SELECT file_name, line, header = expected AS header_ok, fields AS f, f[5] AS "timestamp"
    FROM ${csv_records} JOIN ${expected_headers} USING (source_table)
    WHERE source_table = 'order_csv_lines' AND NOT (is_header AND header = expected)
),
typed AS (
    SELECT *, {
        id: try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT),
        productid: try_cast(regexp_extract(f[2], '^-?\d+$') AS BIGINT),
        price: try_cast(regexp_extract(f[3], '^-?\d+(\.\d+)?$') AS DOUBLE),
        product_name: nullif(f[4], ''),
        "timestamp": ${instant},
        nonsense_column: try_cast(regexp_extract(f[6], '^-?\d+$') AS BIGINT)
    } AS record
    FROM records
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT header_ok THEN 'bad_header'
            WHEN len(f) <> 6 THEN 'bad_field_count'
            WHEN f[1] <> '' AND record.id IS NULL OR f[2] <> '' AND record.productid IS NULL
                OR f[3] <> '' AND record.price IS NULL OR f[5] <> '' AND record."timestamp" IS NULL
                OR f[6] <> '' AND record.nonsense_column IS NULL THEN 'bad_value'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', record, NULL) AS loaded
    FROM typed
)
SELECT file_name, status, loaded.*, if(status <> 'ok', line, NULL) AS raw_line FROM judged
