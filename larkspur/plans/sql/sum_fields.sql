-- Item measure sums per show of the shows table, zeros for shows without items.
WITH items AS ({clean_items}),
m AS (SELECT show_id, quantity, quantity * price AS revenue,
             quantity * price + tax_amount + logistics_amount AS base_revenue,
             system_discount_amount + logistics_amount AS discount_amount FROM items),
s AS (SELECT DISTINCT show_id FROM shows)
SELECT s.show_id, count(m.show_id) AS n_items, coalesce(sum(m.quantity), 0) AS quantity,
       coalesce(sum(m.revenue), 0.0) AS revenue, coalesce(sum(m.base_revenue), 0.0) AS base_revenue,
       coalesce(sum(m.discount_amount), 0.0) AS discount_amount
FROM s LEFT JOIN m ON m.show_id = s.show_id GROUP BY s.show_id
