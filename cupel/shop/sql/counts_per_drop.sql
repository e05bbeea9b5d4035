-- Rows, ids and the period covered, for each feed and drop.
SELECT source_name, drop_no, count(*) AS table_rows, count(id) AS filled_ids,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ${all_changes}
GROUP BY ALL
