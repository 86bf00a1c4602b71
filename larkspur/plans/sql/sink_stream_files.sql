-- The reading-log lines, as a multiset.
SELECT line FROM reading_logs
