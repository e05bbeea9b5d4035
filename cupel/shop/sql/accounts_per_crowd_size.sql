-- How many accounts have their rarest profile in common with so many accounts.
WITH holders AS (
    SELECT id, count(*) OVER (PARTITION BY Person_Name, city, Country) AS crowd
    FROM (SELECT DISTINCT id, Person_Name, city, Country FROM fake_users WHERE id IS NOT NULL)
)
SELECT crowd_size, count(*) AS accounts,
    count(*) / (SELECT count(DISTINCT id) FROM fake_users) AS account_share
FROM (SELECT min(crowd) AS crowd_size FROM holders GROUP BY id)
GROUP BY crowd_size
