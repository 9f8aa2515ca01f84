-- The trailing mean of each segment's metrics.
-- uses: segment_points
SELECT *, avg(value) OVER recent AS ma, (count(*) OVER recent)::INT AS points
FROM segment_points
WINDOW recent AS (PARTITION BY device_category, source, medium, user_type, metric ORDER BY date ROWS 6 PRECEDING)
