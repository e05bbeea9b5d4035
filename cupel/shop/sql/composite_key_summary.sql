-- Row and id counts of gold tables with two-column keys.
SELECT count(*) AS table_rows, count(id) AS unique_ids,
    'shop.shop_gold.fake_orders_clean' AS table_name
FROM (SELECT DISTINCT id, productid FROM fake_orders)
UNION ALL
SELECT count(*), count(id), 'shop.shop_gold.fake_products_clean'
FROM (SELECT DISTINCT id, company_name FROM ${landed_products})
UNION ALL
SELECT count(*), count(id), 'shop.shop_gold.fake_users_clean'
FROM (SELECT DISTINCT id, Country FROM ${landed_users})
