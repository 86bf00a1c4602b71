-- Per feed key, the daily amount sums aligned with the sorted list of all days.
WITH long AS (SELECT strftime(ts, '%Y-%m-%d') AS x, k AS series, sum(amount) AS y FROM sequenced_feeds GROUP BY ALL),
cats AS (SELECT DISTINCT x FROM long), ser AS (SELECT DISTINCT series FROM long)
SELECT s.series, list(c.x ORDER BY c.x) AS categories, list(l.y ORDER BY c.x) AS ys
FROM ser s CROSS JOIN cats c LEFT JOIN long l ON l.series = s.series AND l.x = c.x
GROUP BY s.series
