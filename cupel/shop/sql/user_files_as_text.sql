-- The records of the user files with the right header, by position.
SELECT nullif(fields[1], '') AS id, nullif(fields[2], '') AS Person_Name,
    nullif(fields[3], '') AS person_surname, nullif(fields[4], '') AS Personal_Address,
    nullif(fields[5], '') AS city, nullif(fields[6], '') AS Country,
    nullif(fields[7], '') AS personal_email, nullif(fields[8], '') AS "timestamp",
    nullif(fields[9], '') AS nonsense_column
FROM ${csv_records} JOIN ${expected_headers} USING (source_table)
WHERE source_table = 'user_csv_lines' AND header = expected AND NOT is_header
