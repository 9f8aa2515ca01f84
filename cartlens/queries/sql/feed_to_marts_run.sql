-- Rows and sums per period and user type of the six marts, rebuilt from the log and the feed.
-- uses: longer_season as season, log_with_feed as event_log
-- uses: daily_kpi_mart, daily_funnel_mart, daily_segment_mart
-- uses: monthly_kpi_mart, current_month_kpi_mart, monthly_funnel_mart
SELECT
    mart, coalesce(date, month, current_month) AS period, user_type, count(*) AS row_count,
    sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users,
    sum(purchase_sessions)::BIGINT AS purchase_sessions, sum(revenue) AS revenue
FROM (
    SELECT 'daily_kpi_mart' AS mart, * FROM daily_kpi_mart
    UNION ALL BY NAME SELECT 'daily_funnel_mart' AS mart, * FROM daily_funnel_mart
    UNION ALL BY NAME SELECT 'daily_segment_mart' AS mart, * FROM daily_segment_mart
    UNION ALL BY NAME SELECT 'monthly_kpi_mart' AS mart, * FROM monthly_kpi_mart
    UNION ALL BY NAME SELECT 'current_month_kpi_mart' AS mart, * FROM current_month_kpi_mart
    UNION ALL BY NAME SELECT 'monthly_funnel_mart' AS mart, * FROM monthly_funnel_mart
)
GROUP BY 1, 2, 3
