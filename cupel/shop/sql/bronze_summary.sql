-- Row and id counts of the feeds as delivered.
SELECT count(drop_no) AS table_rows, count(id) AS unique_ids,
    'test_catalog.test_bronze_schema.' || source_name || '_raw' AS table_name
FROM ${feed_names} LEFT JOIN ${all_changes} USING (source_name)
GROUP BY source_name
