-- Each product's latest version and its number of feed rows.
SELECT product.*, counted.feed_rows
FROM ${current_products} AS product
JOIN (SELECT id, count(*) AS feed_rows FROM fake_products GROUP BY id) AS counted
    ON product.id IS NOT DISTINCT FROM counted.id
