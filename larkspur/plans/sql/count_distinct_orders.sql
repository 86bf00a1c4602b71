-- Distinct orders and buyers per pay date of the clean items.
WITH items AS ({clean_items})
SELECT pay_dt, count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users FROM items GROUP BY pay_dt
