-- Bronze and silver keep every row; gold keeps each id's greatest timestamp.
WITH stored AS (
    SELECT source_name, unnest(['bronze', 'silver']) AS layer, id, "timestamp" FROM ${all_changes}
    UNION ALL
    SELECT source_name, 'gold', id, max("timestamp") FROM ${all_changes} GROUP BY source_name, id
),
layers AS (SELECT source_name, unnest(['bronze', 'silver', 'gold']) AS layer FROM ${feed_names})
SELECT layers.source_name, layers.layer, count(stored.layer) AS table_rows,
    table_rows - count(id) AS null_id_rows, count(DISTINCT id) AS distinct_ids,
    table_rows - count("timestamp") AS null_timestamp_rows, max("timestamp") AS latest_timestamp
FROM layers LEFT JOIN stored USING (source_name, layer)
GROUP BY layers.source_name, layers.layer
