-- Each user's latest version, hashed, after the way through CSV files.
WITH silver AS (
    SELECT CAST(id AS BIGINT) AS id, Person_Name AS person_name,
        sha256(person_surname) AS person_surname, sha256(Personal_Address) AS personal_address,
        city, Country AS country, sha256(personal_email) AS personal_email,
        ${instant} AS "timestamp", CAST(drop_no AS BIGINT) AS drop_no
    FROM ${landed_users}
)
SELECT * FROM silver
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, drop_no DESC, person_name DESC, person_surname DESC,
        personal_address DESC, city DESC, country DESC, personal_email DESC
) = 1
