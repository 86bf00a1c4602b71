-- Stamped promotion facts.
SELECT create_dt AS dw_dt, strftime(create_dt, '%Y-%m-%d') || 'T00:00:00+0000' AS dw_ts, event_id AS dw_src_id,
       event_id, type_name, event_name, create_dt, strftime(create_dt, '%Y-%m-%d') AS p_dw_dt
FROM promotions WHERE event_id IS NOT NULL AND create_dt IS NOT NULL
