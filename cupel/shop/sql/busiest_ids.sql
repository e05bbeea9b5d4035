-- The twenty ids with the most rows in each feed.
SELECT source_name,
    CAST(row_number() OVER (
        PARTITION BY source_name ORDER BY count(*) DESC, id NULLS FIRST
    ) AS INTEGER) AS place,
    id, count(*) AS feed_rows, count(DISTINCT drop_no) AS drop_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS row_share
FROM ${all_changes}
GROUP BY source_name, id
QUALIFY place <= 20
