-- Total reading duration per UTC+8 day and user over the parsable lines.
WITH p AS ({parse_reading_logs})
SELECT dt, user_id, sum(duration) AS total_duration FROM p GROUP BY dt, user_id
