-- The product feed as loaded from each file format.
SELECT 'csv' AS file_format, * FROM ${landed_products}
UNION ALL SELECT unnest(['json', 'parquet', 'orc']), * FROM fake_products
