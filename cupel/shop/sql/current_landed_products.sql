-- Each product's latest version, after the way through CSV files.
SELECT * EXCLUDE (nonsense_column)
FROM (SELECT * REPLACE (${instant} AS "timestamp") FROM ${landed_products})
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, drop_no DESC, product_name DESC, price DESC, description DESC,
        stock DESC, company_name DESC
) = 1
