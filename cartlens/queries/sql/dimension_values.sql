-- The distinct values of each filter.
-- uses: daily_segment_mart
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY value NULLS FIRST))::INT AS position, value
FROM (
    SELECT 'month' AS dimension, strftime(date, '%Y-%m') AS value FROM daily_segment_mart
    UNION SELECT 'channel_group', channel_group FROM daily_segment_mart
    UNION SELECT 'device_category', device_category FROM daily_segment_mart
    UNION SELECT 'user_type', user_type FROM daily_segment_mart
)
