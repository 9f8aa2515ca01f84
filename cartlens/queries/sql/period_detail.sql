-- The chosen period of each trend view against the one before.
-- uses: trend_points
WITH paired AS (
    SELECT
        *,
        lag(value) OVER (series ORDER BY period_start) AS previous_value,
        if(bool_or(period_start = selected_date) OVER series, selected_date, max(period_start) OVER series) AS chosen
    FROM trend_points
    WINDOW series AS (PARTITION BY view_id, metric)
)
SELECT
    view_id, metric, period_start, value, previous_value,
    (value - previous_value) / if(metric = 'session_cvr' OR previous_value = 0, 1, previous_value) AS delta,
    CASE
        WHEN previous_value IS NULL THEN 'none'
        WHEN metric = 'session_cvr' THEN 'point'
        WHEN previous_value = 0 THEN 'n/a'
        ELSE 'relative'
    END AS delta_kind,
    MAP {'daily': 'DoD', 'weekly': 'WoW', 'monthly': 'MoM'}[grain] AS benchmark
FROM paired
WHERE period_start = chosen
