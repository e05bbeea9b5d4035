-- Each user's latest valid record in the raw files, hashed.
WITH records AS (
    SELECT file_name, [nullif(field, '') FOR field IN fields] AS f, f[8] AS "timestamp"
    FROM ${csv_records} JOIN ${expected_headers} USING (source_table)
    WHERE source_table = 'user_csv_lines' AND header = expected AND NOT is_header
        AND len(fields) = 9
),
silver AS (
    SELECT try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS id, f[2] AS person_name,
        sha256(f[3]) AS person_surname, sha256(f[4]) AS personal_address, f[5] AS city,
        f[6] AS country, sha256(f[7]) AS personal_email, ${instant} AS "timestamp", file_name, f
    FROM records
)
SELECT * EXCLUDE (f) FROM silver
WHERE (f[1] IS NULL OR id IS NOT NULL) AND (f[8] IS NULL OR "timestamp" IS NOT NULL)
    AND (f[9] IS NULL OR try_cast(regexp_extract(f[9], '^-?\d+$') AS BIGINT) IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, file_name DESC, person_name DESC, person_surname DESC,
        personal_address DESC, city DESC, country DESC, personal_email DESC
) = 1
