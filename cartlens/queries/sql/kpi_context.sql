-- The KPIs of each operations view in its month and the one before.
-- uses: monthly_kpi_mart, selected_month_totals
SELECT
    v.view_id, if(m.month = own.month, 'current', 'previous') AS period, m.month,
    [channel_group, device_category, user_type] = ['All', 'All', 'All'] AS is_exact,
    if(is_exact, m.sessions, coalesce(t.sessions, 0)) AS sessions,
    if(is_exact, m.users, coalesce(t.users, 0)) AS users,
    if(is_exact, m.purchasers, coalesce(t.purchasers, 0)) AS purchasers,
    if(is_exact, m.purchase_sessions, coalesce(t.purchase_sessions, 0)) AS purchase_sessions,
    if(is_exact, m.orders, coalesce(t.orders, 0)) AS orders,
    if(is_exact, m.revenue, coalesce(t.revenue, 0)) AS revenue,
    if(is_exact, m.session_cvr, coalesce(t.session_cvr, 0)) AS session_cvr,
    if(is_exact, m.user_cvr, coalesce(t.user_cvr, 0)) AS user_cvr,
    if(is_exact, m.aov, coalesce(t.aov, 0)) AS aov,
    if(is_exact, m.revenue_per_session, coalesce(t.revenue_per_session, 0)) AS revenue_per_session
FROM operations_views v
JOIN monthly_kpi_mart own ON strftime(own.month, '%Y-%m') = v.report_month
JOIN monthly_kpi_mart m ON datediff('month', m.month, own.month) IN (0, 1)
LEFT JOIN selected_month_totals t ON t.view_id = v.view_id AND t.month = m.month
