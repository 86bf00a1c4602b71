-- Date formats, shifts, day differences, range moves and epoch milliseconds of order items.
SELECT order_id, strftime(pay_dt, '%Y%m%d') AS pay_ymd, CAST(strptime(strftime(pay_dt, '%Y%m%d'), '%Y%m%d') AS DATE) AS parsed,
       CAST(pay_dt + 30 AS DATE) AS due_dt, CAST(load_dt - pay_dt AS INTEGER) AS lag_days,
       CAST(DATE '2016-01-01' + CAST(load_dt - pay_dt AS INTEGER) AS DATE) AS shifted_end,
       strftime(pay_dt, '%Y-%m-%d') || 'T00:00:00+0000' AS dw_ts, epoch_ms(CAST(pay_dt AS TIMESTAMP)) AS pay_ms,
       CAST(CAST(pay_dt AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS local_dt
FROM order_items
