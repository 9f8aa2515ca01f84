-- The series of each trend view.
-- uses: trend_points
SELECT
    view_id, period_start, value,
    if(grain = 'daily', avg(value) OVER (PARTITION BY view_id ORDER BY period_start ROWS 6 PRECEDING), value) AS ma
FROM trend_points
WHERE metric = shown_metric
