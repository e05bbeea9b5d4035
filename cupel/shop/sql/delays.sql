-- All arrival delays of each feed and drop, in microseconds and in rising order.
SELECT source_name, drop_no, list_sort(list(epoch_us(landed_at) - epoch_us("timestamp"))) AS delays
FROM ${all_changes} JOIN drop_log USING (drop_no)
WHERE "timestamp" IS NOT NULL
GROUP BY source_name, drop_no
