-- Runs of consecutive equal values per feed key, in seq order.
WITH f AS (
  SELECT *, CASE WHEN lag(v) OVER (PARTITION BY k ORDER BY seq) IS DISTINCT FROM v THEN 1 ELSE 0 END AS new_run
  FROM sequenced_feeds),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM f)
SELECT k, min(seq) AS first_seq, any_value(v) AS v, max(seq) AS last_seq, count(*) AS n_rows, sum(amount) AS amount
FROM r GROUP BY k, run
