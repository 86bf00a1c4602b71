-- Row events named by the latest earlier table-map event of their table id, member table only.
WITH maps AS (SELECT seq, table_id, db_name, table_name FROM change_events WHERE event_type = 'TABLE_MAP'),
rows_ev AS (SELECT * FROM change_events WHERE event_type IN ('WRITE_ROWS', 'UPDATE_ROWS', 'DELETE_ROWS')),
named AS (
  SELECT r.seq, r.event_type, r.table_id, r.rows,
         (SELECT m.db_name FROM maps m WHERE m.table_id = r.table_id AND m.seq < r.seq ORDER BY m.seq DESC LIMIT 1) AS db_name,
         (SELECT m.table_name FROM maps m WHERE m.table_id = r.table_id AND m.seq < r.seq ORDER BY m.seq DESC LIMIT 1) AS table_name
  FROM rows_ev r)
SELECT seq, event_type, table_id, db_name, table_name, CAST(coalesce(len(rows), 0) AS INTEGER) AS n_rows
FROM named WHERE table_name = 'member'
