-- Fields, counts, substrings, patterns and formats of the reading-log lines.
SELECT "offset", split_part(line, '|', 1) AS stamp, string_split(line, '|')[2] AS level,
       CAST(len(string_split(line, '|')) AS INTEGER) AS n_fields, substring(line, 1, 10) AS day,
       nullif(regexp_extract(line, 'reader-([0-9]+)$', 1), '') AS reader_no,
       regexp_replace(line, '(userId=)[0-9]+', '\1*', 'g') AS masked,
       concat_ws('/', split_part(line, '|', 1), string_split(line, '|')[2]) AS joined,
       printf('%s#%012d', coalesce(string_split(line, '|')[2], 'NONE'), "offset") AS tag
FROM reading_logs
