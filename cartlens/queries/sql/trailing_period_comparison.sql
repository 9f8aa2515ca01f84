-- The four weeks to 31 January 2021 against the four before.
-- uses: season_events
WITH periods AS (
    SELECT
        side,
        count(DISTINCT session_id) AS sessions,
        count(DISTINCT user_pseudo_id) AS users,
        count(DISTINCT user_pseudo_id) FILTER (is_purchase) AS purchasers,
        count(DISTINCT session_id) FILTER (is_purchase) AS purchase_sessions,
        purchase_sessions AS orders,
        sum(amount) AS revenue,
        purchase_sessions / nullif(sessions, 0) AS session_cvr,
        purchasers / nullif(users, 0) AS user_cvr,
        revenue / nullif(purchase_sessions, 0) AS aov,
        revenue / nullif(sessions, 0) AS revenue_per_session
    FROM (VALUES ('previous', DATE '2020-12-07'), ('current', DATE '2021-01-04')) sides (side, start)
    LEFT JOIN season_events ON event_dt BETWEEN start AND start + 27
    GROUP BY side
)
SELECT
    metric,
    max(figure) FILTER (side = 'previous') AS previous_value,
    max(figure) FILTER (side = 'current') AS current_value,
    (current_value - previous_value) / if(metric LIKE '%cvr', 1, nullif(previous_value, 0)) AS change
FROM periods UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (side))))
GROUP BY metric
