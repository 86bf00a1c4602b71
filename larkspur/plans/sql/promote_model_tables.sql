-- Every promoted row of the four model tables with its table, source key and partition.
WITH s AS ({upsert_show_dimension})
SELECT 'dau' AS "table", dw_src_id, p_dw_dt FROM ({load_dau_facts})
UNION ALL SELECT 'event', dw_src_id, p_dw_dt FROM ({load_promotion_facts})
UNION ALL SELECT 'inventory', dw_src_id, p_dw_dt FROM ({load_inventory_facts})
UNION ALL SELECT 'show', dw_src_id, strftime(dw_first_dt, '%Y-%m-%d') FROM s
