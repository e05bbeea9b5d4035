-- Each version of an order once.
SELECT DISTINCT * EXCLUDE (drop_no) FROM ${order_changes}
