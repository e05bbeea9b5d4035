-- Each order's latest version, after the way through CSV files.
SELECT * EXCLUDE (nonsense_column) FROM ${landed_orders}
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, drop_no DESC, productid DESC, price DESC, product_name DESC
) = 1
