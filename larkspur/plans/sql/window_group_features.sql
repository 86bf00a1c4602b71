-- Per clean user, cut, look-back and purchased category-1 group: sums of quantity and amounts.
WITH m AS ({item_measures}), c AS ({window_calendar}), g AS ({model_product_table})
SELECT m.user_id, c.ds_kind, c.anchor_dt, c.lookback, g.category_1_dw_id, coalesce(sum(m.quantity), 0) AS quantity,
       coalesce(sum(m.revenue), 0.0) AS revenue, coalesce(sum(m.base_revenue), 0.0) AS base_revenue,
       coalesce(sum(m.discount_amount), 0.0) AS discount_amount
FROM m JOIN c ON m.pay_dt BETWEEN c.start_dt AND c.end_dt AND c."window" = 'lookback'
LEFT JOIN g ON g.barcode = m.barcode
GROUP BY ALL
