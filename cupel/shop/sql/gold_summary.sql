-- Row and id counts of gold tables keyed by id.
SELECT count(keys.source_name) AS table_rows, count(id) AS unique_ids,
    'test_catalog.test_gold_schema.' || feeds.source_name || '_clean' AS table_name
FROM ${feed_names} AS feeds
LEFT JOIN (SELECT DISTINCT source_name, id FROM ${all_changes}) AS keys USING (source_name)
GROUP BY feeds.source_name
