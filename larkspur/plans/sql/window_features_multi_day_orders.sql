-- Window features of pre-sale items, whose orders can be paid over several days.
WITH order_items AS (SELECT * FROM presale_items)
SELECT * FROM ({window_features})
