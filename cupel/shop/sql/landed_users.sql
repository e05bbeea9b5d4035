-- The user feed as read from CSV files without types: all text, and empty text as null.
SELECT nullif(CAST(COLUMNS('(.*)') AS VARCHAR), '') AS "\1"
FROM fake_users
