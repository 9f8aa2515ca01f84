-- The cumulative funnel per month.
-- uses: monthly_sessions
SELECT
    month,
    count(*) AS sessions,
    count(*) FILTER (depth >= 1) AS view_item_sessions,
    count(*) FILTER (depth >= 2) AS add_to_cart_sessions,
    count(*) FILTER (depth >= 3) AS checkout_sessions,
    count(*) FILTER (depth >= 4) AS funnel_purchase_sessions,
    count(*) FILTER ('purchase' IN names) AS purchase_sessions,
    view_item_sessions / sessions AS session_to_view_rate,
    add_to_cart_sessions / nullif(view_item_sessions, 0) AS view_to_cart_rate,
    checkout_sessions / nullif(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
    funnel_purchase_sessions / nullif(checkout_sessions, 0) AS checkout_to_purchase_rate,
    funnel_purchase_sessions / sessions AS funnel_completion_rate,
    purchase_sessions / sessions AS session_to_purchase_rate,
    count(*) FILTER ('begin_checkout' IN names AND 'add_to_cart' NOT IN names) AS checkout_without_cart_sessions,
    count(*) FILTER ('purchase' IN names AND 'begin_checkout' NOT IN names) AS purchase_without_checkout_sessions
FROM monthly_sessions
GROUP BY month
