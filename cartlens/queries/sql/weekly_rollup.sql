-- Each shop's daily lines summed by week.
-- uses: load_mart_csv
SELECT
    shop_id, date_trunc('week', period)::DATE AS week_start, ((day(week_start) + 6) // 7)::INT AS week_of_month,
    count(*) AS day_count,
    coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(orders), 0)::BIGINT AS orders,
    coalesce(sum(purchase_sessions), 0)::BIGINT AS purchase_sessions,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr,
    coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0) AS aov
FROM load_mart_csv
WHERE mart = 'daily_kpi'
GROUP BY shop_id, week_start
