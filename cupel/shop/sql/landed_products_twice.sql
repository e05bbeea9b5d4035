-- A folder to which the product feed was appended two times.
SELECT * FROM ${landed_products} UNION ALL SELECT * FROM ${landed_products}
