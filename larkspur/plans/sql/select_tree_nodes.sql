-- Order nodes of the purchase tree on two paths: March 2016 days, and the listed barcode.
WITH m AS ({item_measures})
SELECT 1 AS path, user_id, pay_dt AS dw_dt, barcode, order_id, revenue FROM m
WHERE pay_dt BETWEEN DATE '2016-03-01' AND DATE '2016-03-31'
UNION ALL
SELECT 2, user_id, pay_dt, barcode, order_id, revenue FROM m WHERE barcode = '6999999999997'
