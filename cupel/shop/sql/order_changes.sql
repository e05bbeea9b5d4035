-- The order feed with real timestamps and without the noise column.
SELECT * EXCLUDE (nonsense_column) REPLACE (${instant} AS "timestamp")
FROM fake_orders
