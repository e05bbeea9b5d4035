-- The columns of the three feeds, numbered from 1.
SELECT source_name, unnest(names) AS column_name,
    CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no
FROM (
    SELECT 'fake_orders' AS source_name, list(column_name) AS names FROM (DESCRIBE fake_orders)
    UNION ALL SELECT 'fake_products', list(column_name) FROM (DESCRIBE fake_products)
    UNION ALL SELECT 'fake_users', list(column_name) FROM (DESCRIBE fake_users)
)
