-- The monthly KPIs with purchase events as orders.
-- uses: monthly_kpi_mart, dq_revenue_reconciliation
SELECT
    month, sessions, users, purchasers, purchase_events AS orders, revenue, session_cvr,
    revenue / nullif(purchase_events, 0) AS aov
FROM monthly_kpi_mart
JOIN dq_revenue_reconciliation USING (month)
