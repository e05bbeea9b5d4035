-- Each order's latest version.
SELECT * FROM ${order_changes}
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, drop_no DESC, productid DESC, price DESC, product_name DESC
) = 1
