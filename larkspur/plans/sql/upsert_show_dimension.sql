-- Show dimension: the greatest row per show by (end_ts, begin_ts, show_name), stamped from begin_ts.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY end_ts DESC NULLS LAST,
                 begin_ts DESC NULLS LAST, show_name DESC NULLS LAST) AS rn FROM shows) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY show_id) AS dw_id, show_id AS dw_src_id, CAST(begin_ts AS DATE) AS dw_first_dt,
       begin_ts AS dw_first_ts, CAST(begin_ts AS DATE) AS dw_latest_dt, begin_ts AS dw_latest_ts, show_id, show_name,
       begin_ts, end_ts
FROM s
