-- Reading-log lines as (offset, UTC+8 date, user, duration); malformed lines skipped.
WITH t AS (
  SELECT "offset", string_split(line, '|') AS fields FROM reading_logs),
p AS (
  SELECT "offset", list_transform(list_filter(string_split(fields[3], '&'), lambda x: contains(x, '=')),
                                  lambda x: {'k': split_part(x, '=', 1), 'v': x[strpos(x, '=') + 1:]}) AS pairs
  FROM t WHERE len(fields) >= 3),
v AS (
  SELECT "offset",
         TRY_CAST(list_filter(pairs, lambda p: p.k = 'readingTime')[-1].v AS BIGINT) AS reading,
         TRY_CAST(list_filter(pairs, lambda p: p.k = 'logTime')[-1].v AS BIGINT) AS duration,
         list_filter(pairs, lambda p: p.k = 'userId')[-1].v AS user_id
  FROM p)
SELECT "offset", CAST(make_timestamp(reading * 1000) + INTERVAL 8 HOUR AS DATE) AS dt, user_id, duration
FROM v WHERE reading IS NOT NULL AND duration IS NOT NULL AND user_id IS NOT NULL
