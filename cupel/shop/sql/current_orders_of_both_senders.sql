-- Each order's latest version among the feed and the valid lines of the raw files.
SELECT * FROM (
    SELECT * EXCLUDE (drop_no), 'table' AS feed FROM ${order_changes}
    UNION ALL
    SELECT id, productid, price, product_name, "timestamp", 'files'
    FROM ${order_line_outcomes} WHERE status = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, feed DESC, productid DESC, price DESC, product_name DESC
) = 1
