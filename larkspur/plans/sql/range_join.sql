-- Every (clean item, calendar window) pair whose window holds the item's pay date.
WITH items AS ({clean_items}), c AS ({window_calendar})
SELECT i.user_id, i.pay_dt, i.barcode, i.order_id, c.ds_kind, c.anchor_dt, c."window", c.lookback
FROM items i JOIN c ON i.pay_dt BETWEEN c.start_dt AND c.end_dt
