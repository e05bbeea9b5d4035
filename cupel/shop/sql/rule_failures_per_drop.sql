-- How many rows of each drop break each rule.
WITH checks(source_name, drop_no, rule_name, holds) AS (
    SELECT source_name, drop_no, 'id_present', id IS NOT NULL FROM ${all_changes}
    UNION ALL
    SELECT source_name, drop_no, 'timestamp_valid', "timestamp" IS NOT NULL FROM ${all_changes}
    UNION ALL
    SELECT 'fake_orders', drop_no, 'price_in_range', price BETWEEN 10 AND 500 FROM fake_orders
    UNION ALL
    SELECT 'fake_orders', drop_no, 'productid_present', productid IS NOT NULL FROM fake_orders
    UNION ALL
    SELECT 'fake_products', drop_no, 'price_in_range', price BETWEEN 10 AND 500 FROM fake_products
    UNION ALL
    SELECT 'fake_products', drop_no, 'stock_in_range', stock BETWEEN 0 AND 1000 FROM fake_products
)
SELECT source_name, drop_no, rule_name, count(*) AS checked_rows,
    count(*) FILTER (holds IS NOT TRUE) AS failed_rows
FROM checks
GROUP BY ALL
