-- Every value of the three feeds as CSV text, with empty text as null.
SELECT 'fake_orders' AS source_name, column_name, nullif(cell, '') AS cell
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fake_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fake_products', column_name, nullif(cell, '')
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fake_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fake_users', column_name, nullif(cell, '')
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fake_users)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
