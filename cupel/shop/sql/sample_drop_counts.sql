-- Two sample drops per feed, each with the ids from 1 to the feed's row count.
WITH headers AS (
    SELECT source_name, string_agg(column_name, ',' ORDER BY column_no) AS header
    FROM ${feed_columns} WHERE column_name <> 'drop_no'
    GROUP BY source_name
),
sizes AS (
    SELECT source_name, header, count(drop_no) AS n
    FROM headers LEFT JOIN ${all_changes} USING (source_name)
    GROUP BY source_name, header
)
SELECT source_name, header, 2 * n AS table_rows, n AS distinct_ids,
    nullif(least(n, 1), 0) AS min_id, nullif(n, 0) AS max_id, n AS renewed_ids
FROM sizes
