-- Per clean user, cut, look-back and tracked barcode: zero-filled measure sums.
WITH m AS ({item_measures}), c AS ({window_calendar}),
users AS (SELECT DISTINCT user_id FROM m),
codes AS (SELECT unnest(['6900000000000', '6999999999997']) AS barcode),
hits AS (
  SELECT u.user_id, c.ds_kind, c.anchor_dt, c.lookback, b.barcode, m.quantity, m.revenue, m.base_revenue,
         m.discount_amount, m.coupon_cnt, m.event_pe_cnt, m.event_ste_cnt
  FROM users u CROSS JOIN c CROSS JOIN codes b
  LEFT JOIN m ON m.user_id = u.user_id AND m.barcode = b.barcode AND m.pay_dt BETWEEN c.start_dt AND c.end_dt
  WHERE c."window" = 'lookback')
SELECT user_id, ds_kind, anchor_dt, lookback, barcode, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(base_revenue), 0.0) AS base_revenue,
       coalesce(sum(discount_amount), 0.0) AS discount_amount, coalesce(sum(coupon_cnt), 0) AS coupon_cnt,
       coalesce(sum(event_pe_cnt), 0) AS event_pe_cnt, coalesce(sum(event_ste_cnt), 0) AS event_ste_cnt
FROM hits GROUP BY ALL
