-- The user feed as silver holds it.
SELECT id, Person_Name AS person_name, sha256(person_surname) AS person_surname,
    sha256(Personal_Address) AS personal_address, city, Country AS country,
    sha256(personal_email) AS personal_email, "timestamp", drop_no
FROM fake_users
