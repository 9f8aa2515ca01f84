-- The KPIs per week against the week before.
-- uses: season_events
WITH weeks AS (
    SELECT
        date_trunc('week', event_dt)::DATE AS week_start, count(DISTINCT event_dt) AS day_count,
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
    GROUP BY week_start
)
SELECT
    new.*,
    new.revenue / nullif(old.revenue, 0) - 1 AS revenue_wow_pct,
    new.sessions / nullif(old.sessions, 0) - 1 AS sessions_wow_pct,
    new.aov / nullif(old.aov, 0) - 1 AS aov_wow_pct,
    new.session_cvr - old.session_cvr AS session_cvr_wow_point
FROM weeks new
LEFT JOIN weeks old ON old.week_start + 7 = new.week_start
