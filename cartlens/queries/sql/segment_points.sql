-- Four metrics per segment and date.
-- uses: daily_segment_mart
SELECT
    device_category, source, medium, user_type,
    unnest(['revenue', 'sessions', 'session_cvr', 'aov']) AS metric,
    date,
    unnest([coalesce(revenue, 0), sessions, coalesce(session_cvr, 0), coalesce(aov, 0)]) AS value
FROM daily_segment_mart
