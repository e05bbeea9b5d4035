-- Each order's latest version before each cut-off.
SELECT *
FROM (
    VALUES (TIMESTAMPTZ '2025-02-01 00:00:00Z'), (TIMESTAMPTZ '2025-03-01 00:00:00Z'),
        (TIMESTAMPTZ '2025-04-01 00:00:00Z')
) AS cutoffs(as_of)
JOIN ${order_changes} ON "timestamp" < as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, id
    ORDER BY "timestamp" DESC, drop_no DESC, productid DESC, price DESC, product_name DESC
) = 1
