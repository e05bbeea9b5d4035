-- Each product's latest version.
SELECT * FROM ${product_changes}
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, drop_no DESC, product_name DESC, price DESC, description DESC,
        stock DESC, company_name DESC
) = 1
