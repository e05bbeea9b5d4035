-- Counts for each column of the all-text tables.
SELECT 'test_catalog.test_bronze_schema.' || listed.source_name || '_simple_table' AS table_name,
    listed.column_name, column_no, 'string' AS data_type, count(cells.column_name) AS table_rows,
    count(cell) AS filled_rows, count(DISTINCT cell) AS distinct_values
FROM ${feed_columns} AS listed LEFT JOIN ${csv_cells} AS cells USING (source_name, column_name)
GROUP BY listed.source_name, listed.column_name, column_no
