-- Order items with their partition path p_dt=<pay_dt>/p_wh=<warehouse_id>.
SELECT 'p_dt=' || strftime(pay_dt, '%Y-%m-%d') || '/p_wh=' || coalesce(warehouse_id, '__HIVE_DEFAULT_PARTITION__')
         AS prt_path,
       pay_dt, user_id, order_id, barcode, quantity, price, warehouse_id
FROM order_items
