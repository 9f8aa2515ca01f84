-- All four metrics in each period of each trend view.
-- uses: selected_days
WITH periods AS (
    SELECT
        view_id, grain, metric AS shown_metric, selected_date,
        CASE grain
            WHEN 'daily' THEN date
            WHEN 'weekly' THEN date_trunc('week', date)::DATE
            WHEN 'monthly' THEN date_trunc('month', date)::DATE
        END AS period_start,
        coalesce(sum(sessions), 0)::BIGINT AS sessions,
        coalesce(sum(orders), 0)::BIGINT AS orders,
        coalesce(sum(purchase_sessions), 0)::BIGINT AS purchase_sessions,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr,
        coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0) AS aov
    FROM selected_days
    GROUP BY ALL
)
SELECT
    view_id, grain, shown_metric, selected_date, period_start,
    unnest(['revenue', 'sessions', 'session_cvr', 'aov']) AS metric,
    unnest([revenue, sessions, session_cvr, aov]) AS value
FROM periods
WHERE period_start IS NOT NULL
