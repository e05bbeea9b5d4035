-- The narrowest type that fits every value of each column.
WITH cells AS (
    SELECT *, regexp_full_match(cell, '-?\d+') AS is_whole,
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i)-?nan|[+-]?inf(inity)?')
            AS is_number,
        ${instant} IS NOT NULL AS is_instant
    FROM (SELECT *, cell AS "timestamp" FROM ${csv_cells} WHERE cell IS NOT NULL)
)
SELECT source_name, column_name, column_no,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(is_whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(is_instant) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM ${feed_columns} LEFT JOIN cells USING (source_name, column_name)
GROUP BY source_name, column_name, column_no
