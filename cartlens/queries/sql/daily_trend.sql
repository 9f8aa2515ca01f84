-- The daily mart for unfiltered views, summed segments for the others.
-- uses: daily_kpi_mart, segment_daily_series
WITH unfiltered AS (
    SELECT * FROM operations_views WHERE [channel_group, device_category, user_type] = ['All', 'All', 'All']
)
SELECT view_id, date, coalesce(COLUMNS(d.* EXCLUDE (date, users, purchasers, user_cvr)), 0), true AS is_exact
FROM unfiltered
JOIN daily_kpi_mart d ON strftime(date, '%Y-%m') = report_month
UNION ALL
SELECT *, false FROM segment_daily_series ANTI JOIN unfiltered USING (view_id)
