-- Each shop's months as its three files tell them.
-- uses: load_mart_csv
WITH months AS (
    SELECT
        shop_id, date_trunc('month', period)::DATE AS month,
        count(DISTINCT period) FILTER (mart = 'daily_kpi') AS days,
        (day(last_day(min(period))) - days)::INT AS missing_days,
        count(*) FILTER (mart = 'daily_kpi') - days AS repeated_days,
        first(coalesce(revenue, 0) ORDER BY line_no) FILTER (mart = 'monthly_kpi') AS monthly_revenue,
        sum(coalesce(revenue, 0)) FILTER (mart = 'daily_kpi') AS daily_revenue,
        sum(coalesce(revenue, 0)) FILTER (mart = 'daily_segment') AS segment_revenue
    FROM load_mart_csv
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (days),
    (
        abs(daily_revenue - monthly_revenue) <= 0.000001 * greatest(abs(monthly_revenue), 1)
        AND abs(segment_revenue - monthly_revenue) <= 0.000001 * greatest(abs(monthly_revenue), 1)
    ) IS TRUE AS revenue_agrees
FROM months
