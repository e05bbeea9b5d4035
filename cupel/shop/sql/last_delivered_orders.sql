-- Each order as its last drop has it.
SELECT * FROM ${order_changes}
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY drop_no DESC, "timestamp" DESC, productid DESC, price DESC, product_name DESC
) = 1
