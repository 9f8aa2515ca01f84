-- The summed segment rows of each operations view in each month.
-- uses: selected_segments
SELECT
    view_id, month,
    sum(COLUMNS('^(sessions|users|purchasers|purchase_sessions|orders)$'))::BIGINT,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr,
    coalesce(sum(purchasers) / nullif(sum(users), 0), 0) AS user_cvr,
    coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0) AS aov,
    coalesce(sum(revenue) / nullif(sum(sessions), 0), 0) AS revenue_per_session
FROM selected_segments
GROUP BY ALL
