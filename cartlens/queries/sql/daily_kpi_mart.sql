-- The KPIs per date.
-- uses: season_events
SELECT
    event_dt AS date,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (is_purchase) AS purchasers,
    count(DISTINCT session_id) FILTER (is_purchase) AS purchase_sessions,
    purchase_sessions AS orders,
    sum(amount) AS revenue,
    purchase_sessions / nullif(sessions, 0) AS session_cvr,
    purchasers / nullif(users, 0) AS user_cvr,
    revenue / nullif(purchase_sessions, 0) AS aov,
    revenue / nullif(sessions, 0) AS revenue_per_session
FROM season_events
GROUP BY event_dt
