-- The product feed as read from CSV files, which cannot tell empty text from null.
SELECT * REPLACE (
    nullif(product_name, '') AS product_name,
    nullif(description, '') AS description,
    nullif(company_name, '') AS company_name,
    nullif("timestamp", '') AS "timestamp"
)
FROM fake_products
