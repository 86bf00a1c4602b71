-- One entry per show: its latest record as JSON under show:<id>:json, times in epoch milliseconds.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY end_ts DESC NULLS LAST,
                 begin_ts DESC NULLS LAST, show_name DESC NULLS LAST) AS rn FROM shows) WHERE rn = 1)
SELECT 'show:' || show_id || ':json' AS key,
       '{' || concat_ws(',', '"show_id":' || to_json(show_id),
                        CASE WHEN show_name IS NOT NULL THEN '"show_name":' || to_json(show_name) END,
                        CASE WHEN begin_ts IS NOT NULL THEN '"begin_ts":' || CAST(epoch_ms(begin_ts) AS VARCHAR) END,
                        CASE WHEN end_ts IS NOT NULL THEN '"end_ts":' || CAST(epoch_ms(end_ts) AS VARCHAR) END) || '}' AS value
FROM s
