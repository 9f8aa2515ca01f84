-- The mix and rate effect of each segment.
-- uses: compared_segments
WITH segments AS (
    SELECT
        channel_group, device_category, user_type,
        coalesce(sum(sessions) FILTER (NOT is_current), 0) AS old_sessions,
        coalesce(sum(sessions) FILTER (is_current), 0) AS new_sessions,
        sum(purchase_sessions) FILTER (NOT is_current) / nullif(old_sessions, 0) AS old_rate,
        sum(purchase_sessions) FILTER (is_current) / nullif(new_sessions, 0) AS new_rate
    FROM compared_segments
    GROUP BY 1, 2, 3
    HAVING sum(sessions) > 0
),
shares AS (
    SELECT
        channel_group, device_category, user_type,
        old_sessions / nullif(sum(old_sessions) OVER (), 0) AS previous_share,
        new_sessions / nullif(sum(new_sessions) OVER (), 0) AS current_share,
        coalesce(old_rate, new_rate) AS previous_cvr,
        coalesce(new_rate, old_rate) AS current_cvr
    FROM segments
)
SELECT
    *,
    (current_share - previous_share) * (previous_cvr + current_cvr) / 2 AS mix_effect,
    (current_cvr - previous_cvr) * (previous_share + current_share) / 2 AS rate_effect
FROM shares
WHERE previous_share IS NOT NULL AND current_share IS NOT NULL
