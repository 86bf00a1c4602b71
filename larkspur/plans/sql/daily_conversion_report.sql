-- Per date: distinct orders and buyers, revenue, active users and the share of them who bought.
WITH i AS ({clean_items}),
s AS (SELECT pay_dt AS dt, count(DISTINCT order_id) AS order_cnt, count(DISTINCT user_id) AS buyer_cnt,
             coalesce(sum(quantity * price), 0.0) AS revenue FROM i GROUP BY pay_dt),
a AS (SELECT dt, dau FROM daily_active WHERE dt IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dt ORDER BY rn DESC) = 1)
SELECT coalesce(s.dt, a.dt) AS dt, coalesce(order_cnt, 0) AS order_cnt, coalesce(buyer_cnt, 0) AS buyer_cnt,
       coalesce(revenue, 0.0) AS revenue, dau, CASE WHEN dau <> 0 THEN coalesce(buyer_cnt, 0) / dau END AS conversion
FROM s FULL JOIN a ON s.dt = a.dt
