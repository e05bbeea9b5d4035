-- The columns that the three feeds have in common.
SELECT 'fake_orders' AS source_name, drop_no, id, "timestamp" FROM ${order_changes}
UNION ALL SELECT 'fake_products', drop_no, id, "timestamp" FROM ${product_changes}
UNION ALL SELECT 'fake_users', drop_no, id, "timestamp" FROM ${user_changes}
