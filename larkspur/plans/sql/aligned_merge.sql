-- Run sums of the eight feeds merged on their value, up to the smallest of the feeds' greatest values.
WITH runs AS ({stream_keyed_runs}),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, v ORDER BY first_seq DESC) AS rn FROM runs)
        WHERE rn = 1),
bound AS (SELECT min(m) AS f, count(*) AS n FROM (SELECT k, max(v) AS m FROM one GROUP BY k))
SELECT v, list({'k': k, 'amount': amount} ORDER BY k) AS sources
FROM one WHERE (SELECT n FROM bound) >= 8 AND v <= (SELECT f FROM bound) GROUP BY v
