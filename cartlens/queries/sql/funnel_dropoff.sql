-- The four links of each month's funnel.
-- uses: monthly_funnel_mart
SELECT
    *,
    entering - converting AS lost,
    converting / nullif(entering, 0) AS conversion_rate,
    lost / nullif(entering, 0) AS dropoff_rate
FROM (
    SELECT
        month, unnest([1, 2, 3, 4]) AS step_no,
        unnest(['session_to_view', 'view_to_cart', 'cart_to_checkout', 'checkout_to_purchase']) AS step,
        unnest([sessions, view_item_sessions, add_to_cart_sessions, checkout_sessions]) AS entering,
        unnest([view_item_sessions, add_to_cart_sessions, checkout_sessions, funnel_purchase_sessions]) AS converting
    FROM monthly_funnel_mart
)
