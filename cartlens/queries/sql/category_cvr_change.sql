-- Viewing and buying sessions of each category in December and January, overall and by segment.
-- uses: typed_events
WITH entries AS (
    SELECT month = DATE '2021-01-01' AS is_current, *, unnest(items) AS item
    FROM typed_events
    WHERE session_id IS NOT NULL AND event_name IN ('view_item', 'purchase') AND month >= DATE '2020-12-01'
),
changes AS (
    SELECT
        coalesce(item.item_category, '(not set)') AS item_category, breakdown, segment,
        count(DISTINCT session_id) FILTER (NOT is_current AND NOT is_purchase) AS previous_view_sessions,
        count(DISTINCT session_id) FILTER (NOT is_current AND is_purchase) AS previous_purchase_sessions,
        count(DISTINCT session_id) FILTER (is_current AND NOT is_purchase) AS current_view_sessions,
        count(DISTINCT session_id) FILTER (is_current AND is_purchase) AS current_purchase_sessions,
        previous_purchase_sessions / nullif(previous_view_sessions, 0) AS previous_cvr,
        current_purchase_sessions / nullif(current_view_sessions, 0) AS current_cvr,
        current_cvr - previous_cvr AS point_change,
        point_change * current_view_sessions AS order_impact
    FROM (
        SELECT
            *,
            unnest(['all', 'device_category', 'channel_group', 'user_type']) AS breakdown,
            unnest([NULL, device_category, channel_group, user_type]) AS segment
        FROM entries
    )
    GROUP BY 1, 2, 3
)
SELECT *, if(round(order_impact, 6) < 0, row_number() OVER worst_first, NULL)::INT AS problem_rank
FROM changes
WINDOW worst_first AS (
    PARTITION BY breakdown ORDER BY round(order_impact, 6) NULLS LAST, item_category, segment NULLS FIRST
)
