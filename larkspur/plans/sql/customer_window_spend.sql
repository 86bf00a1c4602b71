-- Per customer, cut and look-back over the shop calendar: label, activity, distinct orders, revenue.
WITH items AS (
  {clean_items}
), anchors AS (
  SELECT 'train' AS ds_kind, DATE '2016-06-30' - CAST(3 * i AS INTEGER) AS anchor_dt FROM range(30) t(i)
  UNION ALL SELECT 'test', DATE '2016-10-01'
), lbs AS (
  SELECT unnest([3, 6, 13, 20, 27, 29, 59]) AS lookback
), wins AS (
  SELECT ds_kind, anchor_dt, lookback,
         anchor_dt - 93 - lookback AS s, anchor_dt - 93 AS e,
         anchor_dt - 61 AS ys, anchor_dt AS ye
  FROM anchors, lbs
), users AS (SELECT DISTINCT user_id FROM items)
SELECT u.user_id, w.ds_kind, w.anchor_dt, w.lookback,
       CAST(EXISTS (SELECT 1 FROM items i WHERE i.user_id = u.user_id AND i.pay_dt BETWEEN w.ys AND w.ye) AS INTEGER) AS label,
       CAST(EXISTS (SELECT 1 FROM items i WHERE i.user_id = u.user_id AND i.pay_dt BETWEEN w.s AND w.e) AS INTEGER) AS active,
       (SELECT count(DISTINCT order_id) FROM items i WHERE i.user_id = u.user_id AND i.pay_dt BETWEEN w.s AND w.e) AS order_cnt,
       (SELECT coalesce(sum(quantity * price), 0.0) FROM items i WHERE i.user_id = u.user_id AND i.pay_dt BETWEEN w.s AND w.e) AS revenue
FROM users u, wins w
