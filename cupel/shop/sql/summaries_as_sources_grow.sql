-- A first run loads orders and products; a second adds users.
SELECT run_no, gold.table_name, if(is_new, bronze.table_rows, 0) AS bronze_rows_added,
    gold.table_rows, gold.unique_ids
FROM (
    VALUES (1, 'fake_orders', true), (1, 'fake_products', true),
        (2, 'fake_orders', false), (2, 'fake_products', false), (2, 'fake_users', true)
) AS runs(run_no, source_name, is_new)
JOIN ${gold_summary} AS gold ON contains(gold.table_name, source_name)
JOIN ${bronze_summary} AS bronze ON contains(bronze.table_name, source_name)
