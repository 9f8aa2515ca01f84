-- The change of each segment's metrics from their previous point.
-- uses: segment_points
WITH paired AS (
    SELECT * EXCLUDE (value), lag(date) OVER series AS previous_date, value, lag(value) OVER series AS previous_value
    FROM segment_points
    WINDOW series AS (PARTITION BY device_category, source, medium, user_type, metric ORDER BY date)
)
SELECT
    *,
    (value - previous_value) / if(metric = 'session_cvr' OR previous_value = 0, 1, previous_value) AS delta,
    CASE
        WHEN previous_value IS NULL THEN 'none'
        WHEN metric = 'session_cvr' THEN 'point'
        WHEN previous_value = 0 THEN 'n/a'
        ELSE 'relative'
    END AS delta_kind
FROM paired
