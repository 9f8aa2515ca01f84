-- Each trend view with the daily rows that it selects, or with one row of nulls.
-- uses: daily_kpi_mart
SELECT *
FROM trend_views
LEFT JOIN daily_kpi_mart ON report_month IN ('All', strftime(date, '%Y-%m'))
