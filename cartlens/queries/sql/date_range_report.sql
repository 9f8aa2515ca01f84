-- The total, the months and the days of each operations view in three date ranges.
-- uses: selected_segments, daily_kpi_mart, monthly_kpi_mart
WITH asked AS (
    SELECT
        view_id, range_start, range_end,
        [channel_group, device_category, user_type] = ['All', 'All', 'All'] AS is_all
    FROM operations_views, (
        VALUES (DATE '2020-11-01', DATE '2021-01-31'), (DATE '2020-11-18', DATE '2021-01-10'),
            (DATE '2021-01-04', DATE '2021-01-31')
    ) ranges (range_start, range_end)
),
days AS (
    SELECT * FROM (
        SELECT asked.*, date, sessions, orders, revenue
        FROM asked JOIN selected_segments USING (view_id) WHERE NOT is_all
        UNION ALL
        SELECT asked.*, date, sessions, orders, revenue FROM asked, daily_kpi_mart WHERE is_all
    )
    WHERE date BETWEEN range_start AND range_end
),
terms AS (
    SELECT *, 'day' AS panel, date AS period_start, is_all AS is_exact FROM days
    UNION ALL BY NAME
    SELECT *, 'month' AS panel, date_trunc('month', date)::DATE AS period_start, false AS is_exact FROM days
    WHERE NOT (is_all AND period_start >= range_start AND last_day(date) <= range_end)
    UNION ALL BY NAME
    SELECT asked.*, sessions, orders, revenue, 'month' AS panel, month AS period_start, true AS is_exact
    FROM asked, monthly_kpi_mart WHERE is_all AND month >= range_start AND last_day(month) <= range_end
    UNION ALL BY NAME
    SELECT *, 'total' AS panel, range_start AS period_start, false AS is_exact FROM asked NATURAL LEFT JOIN days
),
sums AS (
    SELECT
        view_id, range_start, range_end, panel, period_start, is_exact,
        coalesce(sum(sessions), 0)::BIGINT AS sessions, coalesce(sum(orders), 0)::BIGINT AS orders,
        coalesce(sum(revenue), 0) AS revenue
    FROM terms
    GROUP BY ALL
)
SELECT
    *,
    if(sessions = 0, 0, orders / sessions) AS session_cvr,
    if(orders = 0, 0, revenue / orders) AS aov,
    if(sessions = 0, 0, revenue / sessions) AS revenue_per_session
FROM sums
