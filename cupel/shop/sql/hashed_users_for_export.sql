-- Silver users without city, and with id and given name hashed too.
SELECT * EXCLUDE (city)
    REPLACE (sha256(CAST(id AS VARCHAR)) AS id, sha256(person_name) AS person_name)
FROM ${hashed_users}
