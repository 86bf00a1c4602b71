-- Occurrences of each key so far, in seq order.
SELECT seq, k, count(*) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_so_far
FROM sequenced_feeds
