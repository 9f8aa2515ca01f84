-- Size, span and totals of the six marts.
-- uses: daily_kpi_mart, daily_funnel_mart, daily_segment_mart
-- uses: monthly_kpi_mart, current_month_kpi_mart, monthly_funnel_mart
SELECT
    mart, row_count, first_period, last_period,
    sessions::BIGINT AS sessions, purchase_sessions::BIGINT AS purchase_sessions, revenue
FROM (
    SELECT 'daily_kpi_mart', count(*), min(date), max(date), sum(sessions), sum(purchase_sessions), sum(revenue)
    FROM daily_kpi_mart
    UNION ALL
    SELECT 'daily_funnel_mart', count(*), min(date), max(date), sum(sessions), sum(purchase_sessions), NULL
    FROM daily_funnel_mart
    UNION ALL
    SELECT 'daily_segment_mart', count(*), min(date), max(date), sum(sessions), sum(purchase_sessions), sum(revenue)
    FROM daily_segment_mart
    UNION ALL
    SELECT 'monthly_kpi_mart', count(*), min(month), max(month), sum(sessions), sum(purchase_sessions), sum(revenue)
    FROM monthly_kpi_mart
    UNION ALL
    SELECT
        'current_month_kpi_mart', count(*), min(current_month), max(current_month),
        sum(sessions), sum(orders), sum(revenue)
    FROM current_month_kpi_mart
    UNION ALL
    SELECT 'monthly_funnel_mart', count(*), min(month), max(month), sum(sessions), sum(purchase_sessions), NULL
    FROM monthly_funnel_mart
) totals (mart, row_count, first_period, last_period, sessions, purchase_sessions, revenue)
