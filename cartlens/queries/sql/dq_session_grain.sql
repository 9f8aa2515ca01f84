-- Events per session in each month.
-- uses: season_events
SELECT
    month, count(DISTINCT session_id) AS sessions, count(*) AS events,
    events / nullif(sessions, 0) AS events_per_session
FROM season_events
GROUP BY month
