-- The user feed as read from CSV files without a header.
SELECT * FROM ${landed_users} AS users(_c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9)
