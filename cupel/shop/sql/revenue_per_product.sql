-- Totals over the current orders.
SELECT productid, count(*) AS order_count, count(*) FILTER (isfinite(price)) AS priced_orders,
    coalesce(fsum(price) FILTER (isfinite(price)), 0) AS revenue
FROM ${current_orders}
GROUP BY productid
