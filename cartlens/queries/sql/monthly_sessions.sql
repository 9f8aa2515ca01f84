-- Each session in each of its months: its event names, and how many steps in a row it has.
-- uses: season_events
SELECT
    month, session_id,
    list(DISTINCT coalesce(event_name, '')) AS names,
    CASE
        WHEN NOT list_contains(names, 'view_item') THEN 0
        WHEN NOT list_contains(names, 'add_to_cart') THEN 1
        WHEN NOT list_contains(names, 'begin_checkout') THEN 2
        WHEN NOT list_contains(names, 'purchase') THEN 3
        ELSE 4
    END AS depth
FROM season_events
WHERE session_id IS NOT NULL
GROUP BY month, session_id
