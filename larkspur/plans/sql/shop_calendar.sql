-- The shop calendar's windows: 30 train cuts three days apart from 2016-06-30 and the test cut
-- 2016-10-01; label [a - 61, a], look-back k [a - 93 - k, a - 93].
SELECT * FROM (
  SELECT 'train' AS ds_kind, CAST(i + 1 AS INTEGER) AS cut_no, CAST(DATE '2016-06-30' - CAST(3 * i AS INTEGER) AS DATE) AS anchor_dt
  FROM range(30) t(i)
  UNION ALL SELECT 'test', 1, DATE '2016-10-01'
) a, (
  SELECT 'label' AS "window", CAST(NULL AS INTEGER) AS lookback
  UNION ALL SELECT 'lookback', CAST(unnest([3, 6, 13, 20, 27, 29, 59]) AS INTEGER)
) w
