-- Ids and instants with more than one variant.
SELECT id, "timestamp", count(*) AS tied_rows,
    count(DISTINCT (productid, price, product_name)) AS variants,
    "timestamp" = max("timestamp") OVER (PARTITION BY id) AS decides_gold
FROM ${order_changes}
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY id, "timestamp"
QUALIFY variants > 1
