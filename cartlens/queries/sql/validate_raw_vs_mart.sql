-- Exact months beside summed days.
-- uses: monthly_kpi_mart, summed_months, dq_revenue_reconciliation
SELECT
    month,
    exact.sessions AS raw_distinct_sessions, summed.sessions AS mart_sum_daily_sessions,
    summed.sessions - exact.sessions AS session_diff,
    exact.users AS raw_distinct_users, summed.users AS mart_sum_daily_users,
    exact.purchasers AS raw_purchasers, summed.purchasers AS mart_sum_daily_purchasers,
    exact.purchase_sessions AS raw_purchase_sessions,
    summed.purchase_sessions AS mart_sum_daily_purchase_sessions,
    summed.purchase_sessions - exact.purchase_sessions AS purchase_session_diff,
    purchase_events AS raw_orders, summed.orders AS mart_orders,
    exact.revenue AS raw_revenue, summed.revenue AS mart_revenue
FROM monthly_kpi_mart exact
JOIN summed_months summed USING (month)
JOIN dq_revenue_reconciliation USING (month)
