-- The links of each entry segment's funnel in December and January.
-- uses: typed_events, monthly_sessions
WITH entries AS (
    SELECT month, session_id, channel_group, device_category, user_type
    FROM typed_events
    WHERE month >= DATE '2020-12-01'
    QUALIFY row_number() OVER (
        PARTITION BY month, session_id
        ORDER BY event_timestamp NULLS FIRST, channel_group, device_category NULLS FIRST, user_type
    ) = 1
),
links AS (
    SELECT *, month = DATE '2021-01-01' AS is_current, unnest([1, 2, 3, 4]) AS step_no
    FROM entries
    JOIN monthly_sessions USING (month, session_id)
)
SELECT
    channel_group, device_category, user_type, step_no,
    count(*) FILTER (NOT is_current AND depth >= step_no - 1) AS previous_entering,
    count(*) FILTER (NOT is_current AND depth >= step_no) AS previous_converting,
    count(*) FILTER (is_current AND depth >= step_no - 1) AS current_entering,
    count(*) FILTER (is_current AND depth >= step_no) AS current_converting,
    previous_converting / nullif(previous_entering, 0) AS previous_rate,
    current_converting / nullif(current_entering, 0) AS current_rate,
    current_rate - previous_rate AS point_change
FROM links
GROUP BY 1, 2, 3, 4
