-- Each shop's trend page.
-- uses: load_mart_csv
WITH days AS (
    SELECT
        shop_id, period, (row_number() OVER (PARTITION BY shop_id ORDER BY line_no))::INT AS place,
        coalesce(COLUMNS('^(sessions|orders|purchase_sessions|revenue|session_cvr|aov)$'), 0)::DOUBLE
    FROM load_mart_csv
    WHERE mart = 'daily_kpi'
),
shops AS (
    SELECT
        shop_id,
        [
            sum(revenue), sum(sessions), sum(orders),
            coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0),
            coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0)
        ] AS totals,
        [max(place), first(place ORDER BY revenue DESC, place), first(place ORDER BY revenue, place)] AS marks
    FROM days
    GROUP BY ALL
),
points AS (
    SELECT
        shop_id, place, unnest([1, 2, 3, 4]) AS position,
        unnest(['revenue', 'sessions', 'session_cvr', 'aov']) AS label,
        unnest([revenue, sessions, session_cvr, aov]) AS value
    FROM days
),
details AS (
    SELECT *, lag(value) OVER (PARTITION BY shop_id, label ORDER BY place) AS base
    FROM points
    QUALIFY place = max(place) OVER (PARTITION BY shop_id)
),
weekdays AS (
    SELECT w.*, coalesce(avg(revenue), 0) AS value
    FROM (
        SELECT
            shop_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
            unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS label
        FROM shops
    ) w
    LEFT JOIN days d ON d.shop_id = w.shop_id AND isodow(d.period) = w.position
    GROUP BY ALL
)
SELECT
    shop_id, 'card' AS panel, unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['revenue', 'sessions', 'orders', 'session_cvr', 'aov']) AS label, unnest(totals) AS value, NULL AS extra
FROM shops
UNION ALL
SELECT
    shop_id, 'trend', place, period::VARCHAR, revenue,
    avg(revenue) OVER (PARTITION BY shop_id ORDER BY place ROWS 6 PRECEDING)
FROM days
UNION ALL
SELECT shop_id, 'mark', position, period::VARCHAR, revenue, NULL
FROM (SELECT shop_id, unnest([1, 2, 3]) AS position, unnest(marks) AS place FROM shops)
JOIN days USING (shop_id, place)
UNION ALL
SELECT shop_id, 'detail', position, label, value, (value - base) / if(label = 'session_cvr' OR base = 0, 1, base)
FROM details
UNION ALL
SELECT shop_id, 'weekday', position, label, value, value / greatest(1, max(value) OVER (PARTITION BY shop_id))
FROM weekdays
