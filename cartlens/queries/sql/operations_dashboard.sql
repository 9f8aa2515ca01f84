-- Each complete shop's operations page for January against December.
-- uses: first_monthly_lines
WITH cards AS (
    SELECT
        shop_id, period, unnest([1, 2, 3, 4, 5]) AS position,
        unnest(['revenue', 'sessions', 'session_cvr', 'aov', 'revenue_per_session']) AS label,
        unnest([coalesce(f, 0) FOR f IN [revenue, sessions, session_cvr, aov, revenue_per_session]]) AS value
    FROM first_monthly_lines
),
days AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY line_no) AS place
    FROM load_mart_csv
    WHERE mart = 'daily_kpi' AND strftime(period, '%Y-%m') = '2021-01'
),
segments AS (
    SELECT
        shop_id, concat(channel_group, '|', device_category, '|', user_type) AS label,
        coalesce(sum(revenue) FILTER (strftime(period, '%Y-%m') = '2020-12'), 0) AS old,
        coalesce(sum(revenue) FILTER (strftime(period, '%Y-%m') = '2021-01'), 0) AS new
    FROM load_mart_csv
    WHERE mart = 'daily_segment'
    GROUP BY ALL
),
panels AS (
    SELECT
        c.shop_id, 'card' AS panel, c.position, c.label, c.value,
        (c.value - p.value) / if(c.label = 'session_cvr', 1, nullif(p.value, 0)) AS change
    FROM cards c
    LEFT JOIN cards p ON p.shop_id = c.shop_id AND p.label = c.label AND p.period = DATE '2020-12-01'
    WHERE c.period = DATE '2021-01-01'
    UNION ALL
    SELECT shop_id, 'revenue', place, period::VARCHAR, coalesce(revenue, 0), NULL FROM days
    UNION ALL
    SELECT shop_id, 'session_cvr', place, period::VARCHAR, coalesce(session_cvr, 0), NULL FROM days
    UNION ALL
    SELECT
        shop_id, 'risk', row_number() OVER (PARTITION BY shop_id ORDER BY round(new - old, 6), label) AS place,
        label, new, coalesce((new - old) / nullif(old, 0), 0)
    FROM segments
    WHERE old > 0 OR new > 0
    QUALIFY place <= 6
)
SELECT panels.* REPLACE (position::INT AS position)
FROM panels
JOIN dashboard_exports USING (shop_id)
WHERE daily_kpi_csv IS NOT NULL AND monthly_kpi_csv IS NOT NULL AND daily_segment_csv IS NOT NULL
