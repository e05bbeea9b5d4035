-- One version per product and instant, valid until the product's next instant.
WITH versions AS (
    SELECT * FROM ${product_changes}
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, "timestamp"
        ORDER BY drop_no DESC, product_name DESC, price DESC, description DESC, stock DESC,
            company_name DESC
    ) = 1
)
SELECT id, "timestamp" AS valid_from,
    lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS valid_to,
    valid_to IS NULL AS is_current, product_name, price, description, stock, company_name, drop_no
FROM versions
