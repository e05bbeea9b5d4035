-- The header that the files of each line table should have.
SELECT 'order_csv_lines' AS source_table,
    ['id', 'productid', 'price', 'product_name', 'timestamp', 'nonsense_column'] AS expected
UNION ALL
SELECT 'user_csv_lines', [
    'id', 'person_name', 'person_surname', 'personal_address', 'city', 'country',
    'personal_email', 'timestamp', 'nonsense_column'
]
