-- The last, highest and lowest point of each segment's metrics.
-- uses: segment_points
SELECT
    device_category, source, medium, user_type, metric,
    max(date) AS latest_date,
    last(value ORDER BY date) AS latest_value,
    first(date ORDER BY round(value, 9) DESC, date) AS high_date,
    first(value ORDER BY round(value, 9) DESC, date) AS high_value,
    first(date ORDER BY round(value, 9), date) AS low_date,
    first(value ORDER BY round(value, 9), date) AS low_value
FROM segment_points
GROUP BY ALL
