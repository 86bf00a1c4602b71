-- Stamped order facts: present required ids, blank optional ids as null, repeats kept.
SELECT pay_dt AS dw_dt, strftime(pay_dt, '%Y-%m-%d') || 'T00:00:00+0000' AS dw_ts, order_id AS dw_src_id,
       pay_dt, user_id, order_id, barcode, quantity, price, warehouse_id,
       CASE WHEN show_id IN ('', 'NULL', 'null') THEN NULL ELSE show_id END AS show_id,
       CASE WHEN preview_show_id IN ('', 'NULL', 'null') THEN NULL ELSE preview_show_id END AS preview_show_id,
       CASE WHEN replay_show_id IN ('', 'NULL', 'null') THEN NULL ELSE replay_show_id END AS replay_show_id,
       CASE WHEN coupon_id IN ('', 'NULL', 'null') THEN NULL ELSE coupon_id END AS coupon_id,
       CASE WHEN event_id IN ('', 'NULL', 'null') THEN NULL ELSE event_id END AS event_id,
       coupon_discount_amount, system_discount_amount, tax_amount, logistics_amount, load_dt,
       strftime(pay_dt, '%Y-%m-%d') AS p_dw_dt
FROM order_items
WHERE pay_dt IS NOT NULL
  AND user_id IS NOT NULL AND user_id NOT IN ('', 'NULL', 'null')
  AND order_id IS NOT NULL AND order_id NOT IN ('', 'NULL', 'null')
  AND barcode IS NOT NULL AND barcode NOT IN ('', 'NULL', 'null')
