-- List prices and order prices, stacked.
SELECT id, price, "timestamp", drop_no, 'fake_products' AS table_name FROM fake_products
UNION ALL SELECT productid, price, "timestamp", drop_no, 'fake_orders' FROM fake_orders
