-- Conversion in December and January under five breakdowns.
-- uses: compared_segments
SELECT
    breakdown, segment, subsegment,
    coalesce(sum(sessions) FILTER (NOT is_current), 0)::BIGINT AS previous_sessions,
    coalesce(sum(sessions) FILTER (is_current), 0)::BIGINT AS current_sessions,
    sum(purchase_sessions) FILTER (NOT is_current) / nullif(previous_sessions, 0) AS previous_cvr,
    sum(purchase_sessions) FILTER (is_current) / nullif(current_sessions, 0) AS current_cvr,
    current_cvr - previous_cvr AS point_change,
    point_change * current_sessions AS order_impact
FROM (
    SELECT
        *,
        unnest(['device_category', 'channel_group', 'source_medium', 'user_type', 'channel_by_device']) AS breakdown,
        unnest([device_category, channel_group, source_medium, user_type, channel_group]) AS segment,
        unnest([NULL, NULL, NULL, NULL, device_category]) AS subsegment
    FROM compared_segments
)
GROUP BY breakdown, segment, subsegment
