-- Per show span: its days, 30-day chunks and hourly log file names.
WITH s AS (SELECT show_id, min(begin_ts) AS b, max(end_ts) AS e FROM shows
           WHERE end_ts IS NOT NULL AND end_ts >= begin_ts GROUP BY show_id),
d AS (SELECT show_id, CAST(unnest(generate_series(CAST(b AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
days AS (SELECT show_id, 'days' AS kind, CAST(row_number() OVER (PARTITION BY show_id ORDER BY day) AS INTEGER) AS n,
                day AS start_dt, day AS end_dt, CAST(NULL AS VARCHAR) AS name FROM d),
c AS (SELECT show_id, CAST(e AS DATE) AS last_day,
             CAST(unnest(generate_series(CAST(b AS DATE), CAST(e AS DATE), INTERVAL 30 DAY)) AS DATE) AS cs FROM s),
chunks AS (SELECT show_id, 'chunks', CAST(row_number() OVER (PARTITION BY show_id ORDER BY cs) AS INTEGER),
                  cs, least(CAST(cs + 29 AS DATE), last_day), CAST(NULL AS VARCHAR) FROM c),
h AS (SELECT show_id, e, unnest(generate_series(date_trunc('hour', b), e, INTERVAL 1 HOUR)) AS hr FROM s),
files AS (SELECT show_id, 'files', CAST(row_number() OVER (PARTITION BY show_id ORDER BY hr) AS INTEGER),
                 CAST(hr AS DATE), CAST(hr AS DATE), 'reader_readtime_' || strftime(hr, '%Y%m%d%H') || '.log'
          FROM h WHERE hr < e)
SELECT * FROM days UNION ALL SELECT * FROM chunks UNION ALL SELECT * FROM files
