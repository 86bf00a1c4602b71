-- Order nodes of the purchase tree with the net revenue of promoted orders in March 2016, and those orders alone.
WITH m AS ({item_measures}),
n AS (SELECT *, event_pe_cnt <> 0 AND pay_dt BETWEEN DATE '2016-03-01' AND DATE '2016-03-31' AS found FROM m)
SELECT 'pruned' AS mode, user_id, pay_dt AS dw_dt, barcode, order_id, revenue, revenue - discount_amount AS net_revenue FROM n WHERE found
UNION ALL
SELECT 'merged', user_id, pay_dt, barcode, order_id, revenue, CASE WHEN found THEN revenue - discount_amount END FROM n
