-- The segment mart rebuilt from the log and the late events.
-- uses: log_with_late_events as event_log, daily_segment_mart
SELECT * FROM daily_segment_mart
