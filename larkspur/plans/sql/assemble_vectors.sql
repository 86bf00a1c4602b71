-- Per user and cut: the label as a double and (active, order_cnt, revenue) per look-back, ascending.
WITH s AS ({customer_window_spend})
SELECT user_id, ds_kind, anchor_dt, CAST(max(label) AS DOUBLE) AS label,
       flatten(list([CAST(active AS DOUBLE), CAST(order_cnt AS DOUBLE), revenue] ORDER BY lookback)) AS features_array
FROM s GROUP BY user_id, ds_kind, anchor_dt
