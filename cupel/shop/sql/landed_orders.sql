-- The order feed as read from CSV files, which cannot tell empty text from null.
SELECT * REPLACE (nullif(product_name, '') AS product_name, ${instant} AS "timestamp")
FROM fake_orders
