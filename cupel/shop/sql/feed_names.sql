-- One row per feed, so that an empty feed still shows in a report.
SELECT unnest(['fake_orders', 'fake_products', 'fake_users']) AS source_name
