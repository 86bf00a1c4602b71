-- The ten highest-revenue clean items with a deterministic tie order.
WITH items AS ({clean_items})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, order_id, barcode, user_id, pay_dt) AS INTEGER) AS rank,
       user_id, pay_dt, order_id, barcode, revenue
FROM (SELECT *, quantity * price AS revenue FROM items WHERE quantity * price IS NOT NULL)
ORDER BY revenue DESC, order_id, barcode, user_id, pay_dt LIMIT 10
