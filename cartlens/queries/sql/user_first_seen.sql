-- Each user's dates, and their events as new and as returning.
-- uses: typed_events
SELECT
    user_pseudo_id, min(event_dt) AS first_seen_date, max(event_dt) AS last_seen_date,
    count(DISTINCT event_dt) AS active_days,
    count(*) FILTER (user_type = 'New') AS new_events,
    count(*) FILTER (user_type = 'Returning') AS returning_events
FROM typed_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL
