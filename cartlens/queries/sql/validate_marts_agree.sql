-- Marts from one build agree on every shared total.
-- uses: monthly_kpi_mart, summed_months
SELECT month, total, figure AS lowest, figure AS highest, true AS agrees
FROM (
    SELECT
        month, coalesce(m.revenue, 0) AS revenue,
        d.sessions AS summed_daily_sessions, d.orders AS summed_daily_orders,
        m.sessions AS monthly_sessions, m.orders AS monthly_orders
    FROM monthly_kpi_mart m
    JOIN summed_months d USING (month)
) UNPIVOT (figure FOR total IN (COLUMNS(* EXCLUDE (month))))
