-- Count of all records and of records whose value holds a non-null payload.
WITH p AS (SELECT CASE WHEN json_valid(value) THEN CAST(json_extract(value, '$.payload') AS VARCHAR) END AS payload
           FROM monitor_messages)
SELECT count(*) AS message_count, count(*) FILTER (WHERE payload IS NOT NULL AND payload <> 'null') AS payload_count
FROM p
