-- Order items with their product (and its category-1 dictionary id) and show, misses as nulls.
WITH p AS ({upsert_product_dimension}), k AS ({update_category_dictionary}), s AS ({upsert_show_dimension})
SELECT o.order_id, o.barcode, p.dw_id AS product_dw_id, p.product_name AS product_product_name,
       k.dw_id AS product_category_1_dw_id, s.dw_id AS show_dw_id, s.show_name AS show_show_name
FROM order_items o LEFT JOIN p ON o.barcode = p.barcode LEFT JOIN k ON p.category_1 = k.dw_keyword
LEFT JOIN s ON o.show_id = s.show_id
