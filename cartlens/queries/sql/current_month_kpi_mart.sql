-- The season's last month against the one before.
-- uses: monthly_kpi_mart
SELECT
    new.month AS current_month, old.month AS comparison_month,
    new.revenue, new.revenue / nullif(old.revenue, 0) - 1 AS revenue_mom_pct,
    new.sessions, new.sessions / nullif(old.sessions, 0) - 1 AS sessions_mom_pct,
    new.session_cvr, new.session_cvr - old.session_cvr AS session_cvr_mom_point,
    new.aov, new.aov / nullif(old.aov, 0) - 1 AS aov_mom_pct,
    new.revenue_per_session,
    new.revenue_per_session / nullif(old.revenue_per_session, 0) - 1 AS revenue_per_session_mom_pct,
    new.orders, new.orders / nullif(old.orders, 0) - 1 AS orders_mom_pct
FROM monthly_kpi_mart new
JOIN monthly_kpi_mart old ON old.month + INTERVAL 1 MONTH = new.month
WHERE new.month = (SELECT date_trunc('month', last_day) FROM season)
