-- Stamped inventory facts with the composite source key.
SELECT snapshot_dt AS dw_dt, strftime(snapshot_dt, '%Y-%m-%d') || 'T00:00:00+0000' AS dw_ts,
       '{"warehouse_id":' || to_json(warehouse_id) || ',"barcode":' || to_json(barcode) || '}' AS dw_src_id,
       snapshot_dt, warehouse_id, barcode, stock, strftime(snapshot_dt, '%Y-%m-%d') AS p_dw_dt
FROM stock_snapshots WHERE snapshot_dt IS NOT NULL AND warehouse_id IS NOT NULL AND barcode IS NOT NULL
