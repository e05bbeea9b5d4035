-- Each user's latest version when given names are sensitive too.
WITH silver AS (
    SELECT * REPLACE (sha256(person_name) AS person_name, ${instant} AS "timestamp")
    FROM ${hashed_users}
)
SELECT * FROM silver
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, drop_no DESC, person_name DESC, person_surname DESC,
        personal_address DESC, city DESC, country DESC, personal_email DESC
) = 1
