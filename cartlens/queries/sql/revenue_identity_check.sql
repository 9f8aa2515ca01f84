-- Revenue against the product of its factors on each segment row.
-- uses: daily_segment_mart
SELECT
    date, device_category, source, medium, user_type, sessions, purchase_sessions, revenue,
    sessions * session_cvr * aov AS rebuilt_revenue,
    abs(revenue - rebuilt_revenue) <= 0.000001 * greatest(1, abs(revenue)) AS identity_holds,
    (purchase_sessions = 0 AND revenue <> 0) IS TRUE AS revenue_without_order
FROM daily_segment_mart
