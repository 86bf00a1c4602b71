-- Clean leaf items with revenue, base revenue, discount and the coupon and event flags.
WITH items AS ({clean_items}),
ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY create_dt DESC NULLS LAST,
                                                event_name DESC NULLS LAST) AS rn FROM promotions) WHERE rn = 1
)
SELECT i.user_id, i.pay_dt, i.barcode, i.order_id, i.quantity, i.price,
       i.quantity * i.price AS revenue,
       i.quantity * i.price + i.tax_amount + i.logistics_amount AS base_revenue,
       i.system_discount_amount + i.logistics_amount AS discount_amount,
       CASE WHEN i.coupon_id IS NOT NULL AND i.coupon_id NOT IN ('', 'NULL', 'null') THEN 1 ELSE 0 END AS coupon_cnt,
       CASE WHEN e.type_name = '专题' THEN 1 ELSE 0 END AS event_ste_cnt,
       CASE WHEN e.type_name = '活动' THEN 1 ELSE 0 END AS event_pe_cnt
FROM items i LEFT JOIN ev e
  ON e.event_id = CASE WHEN i.event_id IN ('', 'NULL', 'null') THEN NULL ELSE i.event_id END
