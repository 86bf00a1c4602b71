-- Items and distinct orders per warehouse of the staged order items.
SELECT warehouse_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders FROM order_items GROUP BY warehouse_id
