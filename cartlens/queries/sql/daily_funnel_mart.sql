-- The independent funnel per date and entry segment.
-- uses: session_step_flags, channel_mapping
SELECT
    event_dt AS date, device_category, source, medium, source_medium, channel_group,
    count(*) AS sessions,
    count(*) FILTER (has_view_item) AS view_item_sessions,
    count(*) FILTER (has_add_to_cart) AS add_to_cart_sessions,
    count(*) FILTER (has_begin_checkout) AS checkout_sessions,
    count(*) FILTER (has_purchase) AS purchase_sessions,
    view_item_sessions / sessions AS session_to_view_rate,
    add_to_cart_sessions / nullif(view_item_sessions, 0) AS view_to_cart_rate,
    checkout_sessions / nullif(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
    purchase_sessions / nullif(checkout_sessions, 0) AS checkout_to_purchase_rate,
    purchase_sessions / sessions AS session_to_purchase_rate
FROM session_step_flags
JOIN channel_mapping USING (source, medium)
GROUP BY 1, 2, 3, 4, 5, 6
