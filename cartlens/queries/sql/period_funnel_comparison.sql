-- The links of the cumulative funnel in three pairs of periods.
-- uses: season_events
WITH periods (comparison, side, first_day, last_day) AS (
    VALUES
        ('four_weeks', 'current', '2021-01-04', '2021-01-31'), ('four_weeks', 'previous', '2020-12-07', '2021-01-03'),
        ('week', 'current', '2021-01-25', '2021-01-31'), ('week', 'previous', '2021-01-18', '2021-01-24'),
        ('whole_range', 'current', '2021-01-04', '2021-01-31'), ('whole_range', 'previous', '2020-11-01', '2021-01-31')
),
links AS (
    SELECT *, ['view_item', 'add_to_cart', 'begin_checkout', 'purchase'][:step_no] AS needed
    FROM (
        VALUES (1, 'session_to_view'), (2, 'view_to_cart'), (3, 'cart_to_checkout'), (4, 'checkout_to_purchase')
    ) named (step_no, step)
),
sessions AS (
    SELECT comparison, side, session_id, list(coalesce(event_name, '')) AS names
    FROM periods JOIN season_events ON event_dt BETWEEN first_day::DATE AND last_day::DATE
    WHERE session_id IS NOT NULL
    GROUP BY ALL
),
flows AS (
    SELECT
        comparison, side, step_no, step,
        count(session_id) FILTER (list_has_all(names, needed[:-2])) AS entering,
        count(session_id) FILTER (list_has_all(names, needed)) AS converting
    FROM periods CROSS JOIN links LEFT JOIN sessions USING (comparison, side)
    GROUP BY ALL
)
SELECT
    comparison, step_no, step,
    p.entering AS previous_entering, p.converting AS previous_converting, p.entering - p.converting AS previous_lost,
    c.entering AS current_entering, c.converting AS current_converting, c.entering - c.converting AS current_lost,
    p.converting / nullif(p.entering, 0) AS previous_rate, c.converting / nullif(c.entering, 0) AS current_rate,
    current_rate - previous_rate AS point_change,
    row_number() OVER (PARTITION BY comparison ORDER BY round(point_change, 9) NULLS LAST, step_no)::INT AS fall_rank
FROM flows p JOIN flows c USING (comparison, step_no, step)
WHERE p.side = 'previous' AND c.side = 'current'
