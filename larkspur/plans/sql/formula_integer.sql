-- gcd and lcm with 36 and the factorial of amount floor-modulo 21.
SELECT seq, gcd(amount, 36) AS g, CASE WHEN gcd(amount, 36) = 0 THEN 0 ELSE amount * 36 // gcd(amount, 36) END AS l,
       CASE WHEN amount IS NULL THEN NULL ELSE CAST(factorial(CAST(((amount % 21) + 21) % 21 AS INTEGER)) AS BIGINT) END AS f
FROM sequenced_feeds
