-- The five card metrics of each operations view in both months.
-- uses: kpi_context
WITH cards AS (
    SELECT
        view_id, period, is_exact, unnest([1, 2, 3, 4, 5]) AS position,
        unnest(['revenue', 'sessions', 'session_cvr', 'aov', 'revenue_per_session']) AS metric,
        unnest([revenue, sessions, session_cvr, aov, revenue_per_session]) AS figure
    FROM kpi_context
)
SELECT
    c.view_id, c.is_exact, c.position, c.metric,
    CASE WHEN p.view_id IS NOT NULL THEN coalesce(p.figure, 0) END AS previous_value,
    coalesce(c.figure, 0) AS current_value,
    (current_value - previous_value) / if(c.metric = 'session_cvr', 1, nullif(previous_value, 0)) AS change
FROM cards c
LEFT JOIN cards p ON p.view_id = c.view_id AND p.metric = c.metric AND p.period = 'previous'
WHERE c.period = 'current'
