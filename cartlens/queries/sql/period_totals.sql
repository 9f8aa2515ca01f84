-- The totals of each trend view.
-- uses: selected_days
SELECT
    view_id, count(date) AS day_count,
    coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(orders), 0)::BIGINT AS orders,
    coalesce(sum(purchase_sessions), 0)::BIGINT AS purchase_sessions,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr,
    coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0) AS aov
FROM selected_days
GROUP BY ALL
