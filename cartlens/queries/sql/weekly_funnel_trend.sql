-- The daily funnel summed by week, channel and device.
-- uses: daily_funnel_mart
SELECT
    *,
    view_item_sessions / sessions AS session_to_view_rate,
    add_to_cart_sessions / nullif(view_item_sessions, 0) AS view_to_cart_rate,
    checkout_sessions / nullif(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
    purchase_sessions / nullif(checkout_sessions, 0) AS checkout_to_purchase_rate,
    purchase_sessions / sessions AS session_to_purchase_rate,
    add_to_cart_sessions > view_item_sessions
        OR checkout_sessions > add_to_cart_sessions
        OR purchase_sessions > checkout_sessions AS has_lost_events
FROM (
    SELECT
        date_trunc('week', date)::DATE AS week_start, channel_group, device_category,
        sum(COLUMNS('sessions$'))::BIGINT
    FROM daily_funnel_mart
    GROUP BY ALL
)
