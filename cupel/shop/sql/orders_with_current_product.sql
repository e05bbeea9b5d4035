-- Each current order with its product as it is now.
SELECT o.id, o.productid, o.price, p.id IS NOT NULL AS product_found,
    p.product_name AS listed_name, p.company_name, p.price AS list_price
FROM ${current_orders} AS o
LEFT JOIN ${current_products} AS p ON p.id = o.productid
