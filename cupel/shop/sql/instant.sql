-- The instant that the outer query's "timestamp" text names; null unless ISO-8601 with offset.
SELECT try_cast("timestamp" AS TIMESTAMPTZ)
WHERE regexp_full_match(
    "timestamp",
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-8]):[0-5]\d)'
)
