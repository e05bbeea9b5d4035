-- What becomes of each drop's ids when the drops are merged in order.
WITH ids AS (
    SELECT source_name, drop_no, id, count(*) AS rows_in,
        coalesce(max("timestamp"), '-infinity') AS newest
    FROM ${all_changes}
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT max(earlier.newest) FROM ids AS earlier
        WHERE earlier.source_name = ids.source_name AND earlier.id IS NOT DISTINCT FROM ids.id
            AND earlier.drop_no < ids.drop_no
    ) AS known
    FROM ids
),
drops AS (
    SELECT source_name, drop_no, CAST(sum(rows_in) AS BIGINT) AS rows_in,
        count(*) FILTER (known IS NULL) AS inserted_ids,
        count(*) FILTER (newest >= known) AS updated_ids,
        count(*) FILTER (newest < known) AS ignored_ids
    FROM compared
    GROUP BY source_name, drop_no
)
SELECT *,
    CAST(sum(inserted_ids) OVER (PARTITION BY source_name ORDER BY drop_no) AS BIGINT) AS gold_rows
FROM drops
