-- Monthly sums of the daily mart, and their ratios.
-- uses: summed_months
SELECT
    month, sessions AS sum_daily_sessions, purchase_sessions AS sum_daily_purchase_sessions, orders, revenue,
    purchase_sessions / nullif(sessions, 0) AS approx_session_cvr,
    revenue / nullif(orders, 0) AS aov,
    revenue / nullif(sessions, 0) AS approx_revenue_per_session
FROM summed_months
