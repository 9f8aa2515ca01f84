-- The monthly funnel rebuilt from the log and the late events.
-- uses: log_with_late_events as event_log, monthly_funnel_mart
SELECT * FROM monthly_funnel_mart
