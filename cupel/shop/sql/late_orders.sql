-- Order rows that an earlier drop had already overtaken.
WITH changes AS ${order_changes},
drops AS (SELECT id, drop_no, max("timestamp") AS newest FROM changes GROUP BY ALL),
compared AS (
    SELECT id, drop_no, "timestamp", (
        SELECT max(newest) FROM drops
        WHERE drops.id = changes.id AND drops.drop_no < changes.drop_no
    ) AS newest_before
    FROM changes
)
SELECT *, epoch_us(newest_before) - epoch_us("timestamp") AS behind_micros
FROM compared
WHERE newest_before > "timestamp"
