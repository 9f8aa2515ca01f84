-- New and returning users per date, late events included.
-- uses: log_with_late_events as event_log, typed_events
SELECT
    event_dt AS date,
    count(DISTINCT user_pseudo_id) FILTER (user_type = 'New') AS new_users,
    count(DISTINCT user_pseudo_id) FILTER (user_type = 'Returning') AS returning_users
FROM typed_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL
