-- Formula arithmetic per order item: product, power, floor modulo, variadic sum and product, signed division.
SELECT order_id, price * quantity AS a, pow(tax_amount, 2) AS b,
       CAST(((quantity % 3) + 3) % 3 AS INTEGER) AS m, price + tax_amount + logistics_amount AS s,
       quantity * price * logistics_amount AS r,
       CASE WHEN tax_amount IS NULL OR logistics_amount IS NULL THEN NULL
            WHEN logistics_amount = 0 THEN CASE WHEN tax_amount < 0 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
            ELSE tax_amount / logistics_amount END AS d
FROM order_items
