-- Each current order with its product as it was when the order was placed.
WITH orders AS ${current_orders},
matches AS (
    SELECT o.id, p.valid_from AS listed_at, p.price AS list_price, p.stock
    FROM (SELECT * FROM orders WHERE productid IS NOT NULL AND "timestamp" IS NOT NULL) AS o
    ASOF JOIN ${product_history} AS p ON p.id = o.productid AND o."timestamp" >= p.valid_from
)
SELECT orders.id, productid, price, "timestamp", listed_at, list_price, stock
FROM orders
LEFT JOIN matches ON matches.id IS NOT DISTINCT FROM orders.id
