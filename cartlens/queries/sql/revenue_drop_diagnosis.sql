-- The candidate with the lowest change at each level.
-- uses: monthly_kpi_mart, funnel_step_change, compared_segments
WITH factors AS (
    SELECT
        unnest(['kpi', 'factor', 'factor', 'factor']) AS level,
        unnest(['revenue', 'sessions', 'session_cvr', 'aov']) AS finding,
        unnest([old.revenue, old.sessions, old.session_cvr, old.aov]) AS previous_value,
        unnest([new.revenue, new.sessions, new.session_cvr, new.aov]) AS current_value
    FROM monthly_kpi_mart new
    JOIN monthly_kpi_mart old ON old.month + INTERVAL 1 MONTH = new.month
    WHERE new.month = DATE '2021-01-01'
),
dimensions AS (
    SELECT
        level, finding,
        coalesce(sum(revenue) FILTER (NOT is_current), 0) AS previous_value,
        coalesce(sum(revenue) FILTER (is_current), 0) AS current_value
    FROM compared_segments
        UNPIVOT INCLUDE NULLS (finding FOR level IN (device_category, channel_group, source_medium, user_type))
    GROUP BY ALL
),
candidates AS (
    SELECT *, current_value / nullif(previous_value, 0) - 1 AS change FROM factors
    UNION ALL SELECT 'funnel_step', step || '_rate', previous_rate, current_rate, point_change FROM funnel_step_change
    UNION ALL SELECT *, current_value - previous_value FROM dimensions
)
SELECT *
FROM candidates
WHERE change IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY level ORDER BY round(change, 9), finding NULLS FIRST) = 1
