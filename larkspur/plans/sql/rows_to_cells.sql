-- Wide-column cells of the shows: cf1 {show_name, begin_ts}, cf2 {end_ts}; null values give no cell.
SELECT * FROM (
  SELECT show_id AS row_key, 'cf1' AS family, 'show_name' AS qualifier, show_name AS value FROM shows
  UNION ALL SELECT show_id, 'cf1', 'begin_ts', strftime(begin_ts, '%Y-%m-%d %H:%M:%S') FROM shows
  UNION ALL SELECT show_id, 'cf2', 'end_ts', strftime(end_ts, '%Y-%m-%d %H:%M:%S') FROM shows
) WHERE value IS NOT NULL
