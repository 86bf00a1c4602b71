-- Per stock count: units sold by the warehouse in the week from that day on, and what remains.
WITH i AS ({clean_items}),
k AS (SELECT snapshot_dt, warehouse_id, barcode, max(stock) AS stock FROM stock_snapshots GROUP BY ALL),
w AS (SELECT k.snapshot_dt, k.warehouse_id, k.barcode, k.stock, coalesce(sum(i.quantity), 0) AS sold_quantity
      FROM k LEFT JOIN i ON i.barcode = k.barcode AND i.warehouse_id = k.warehouse_id
                        AND i.pay_dt BETWEEN k.snapshot_dt AND k.snapshot_dt + 6
      GROUP BY ALL)
SELECT *, stock - sold_quantity AS remaining, CAST(stock < sold_quantity AS INTEGER) AS short FROM w
