-- Distinct counts over the 7 and 28 days up to each date.
-- uses: season_events
SELECT
    date, window_days,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (is_purchase) AS purchasers,
    count(DISTINCT session_id) FILTER (is_purchase) AS purchase_sessions,
    purchase_sessions / nullif(sessions, 0) AS session_cvr,
    purchasers / nullif(users, 0) AS user_cvr
FROM (SELECT date, unnest([7, 28]) AS window_days FROM (SELECT DISTINCT event_dt AS date FROM season_events))
JOIN season_events ON event_dt BETWEEN date - window_days + 1 AND date
GROUP BY date, window_days
