-- Each shop's daily lines summed by month, beside its monthly line.
-- uses: first_monthly_lines
WITH months AS (
    SELECT
        shop_id, date_trunc('month', period)::DATE AS month, count(*) AS day_count,
        coalesce(sum(sessions), 0)::BIGINT AS sessions,
        coalesce(sum(orders), 0)::BIGINT AS orders,
        coalesce(sum(purchase_sessions), 0)::BIGINT AS purchase_sessions,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr,
        coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0) AS aov
    FROM load_mart_csv
    WHERE mart = 'daily_kpi'
    GROUP BY ALL
)
SELECT m.*, line.sessions AS exact_sessions, m.sessions - line.sessions AS session_diff
FROM months m
LEFT JOIN first_monthly_lines line ON line.shop_id = m.shop_id AND line.period = m.month
