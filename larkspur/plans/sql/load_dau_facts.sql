-- Stamped daily active users, keyed by the row number's text.
SELECT dt AS dw_dt, strftime(dt, '%Y-%m-%d') || 'T00:00:00+0000' AS dw_ts, CAST(rn AS VARCHAR) AS dw_src_id, dt, dau,
       strftime(dt, '%Y-%m-%d') AS p_dw_dt
FROM daily_active WHERE dt IS NOT NULL
