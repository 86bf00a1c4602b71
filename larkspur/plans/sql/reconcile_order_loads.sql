-- Per business day, staged items by what became of them.
WITH kept AS (
  SELECT i.*, coalesce((SELECT min(feed_dt) FROM product_feed f WHERE f.barcode = i.barcode) > i.load_dt, true) AS early FROM ({clean_items}) i
),
days AS (
  SELECT pay_dt, count(*) AS staged, max(load_dt - pay_dt) AS max_delay, count(*) FILTER (WHERE
    coalesce(user_id, '') IN ('', 'NULL', 'null') OR coalesce(order_id, '') IN ('', 'NULL', 'null') OR coalesce(barcode, '') IN ('', 'NULL', 'null')) AS rejected
  FROM order_items GROUP BY pay_dt
),
used AS (
  SELECT pay_dt, count(*) AS n, count(*) FILTER (WHERE early) AS early, sum(quantity * price) FILTER (WHERE early) AS early_revenue FROM kept GROUP BY pay_dt
)
SELECT pay_dt, staged, rejected, staged - rejected - coalesce(n, 0) AS superseded, coalesce(early, 0) AS early,
       coalesce(n, 0) - coalesce(early, 0) AS complete, coalesce(early_revenue, 0) AS early_revenue, max_delay
FROM days LEFT JOIN used USING (pay_dt)
