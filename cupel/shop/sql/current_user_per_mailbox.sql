-- The latest silver row of each email digest.
SELECT * FROM (SELECT * REPLACE (${instant} AS "timestamp") FROM ${hashed_users})
QUALIFY row_number() OVER (
    PARTITION BY personal_email
    ORDER BY "timestamp" DESC, drop_no DESC, id DESC, person_name DESC, person_surname DESC,
        personal_address DESC, city DESC, country DESC
) = 1
