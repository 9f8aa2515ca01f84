-- The span of the log and its size.
-- uses: season_events
SELECT
    min(event_dt) AS min_event_date, max(event_dt) AS max_event_date, count(DISTINCT event_dt) AS day_count,
    count(*) AS event_count, count(DISTINCT user_pseudo_id) AS user_count
FROM season_events
