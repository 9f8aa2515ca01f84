-- Sessions that viewed and that bought each category.
-- uses: season_events
SELECT
    month, coalesce(item.item_category, '(not set)') AS item_category,
    count(DISTINCT session_id) FILTER (NOT is_purchase) AS view_sessions,
    count(DISTINCT session_id) FILTER (is_purchase) AS purchase_sessions,
    purchase_sessions / nullif(view_sessions, 0) AS view_to_purchase_rate
FROM (SELECT month, session_id, event_name, is_purchase, unnest(items) AS item FROM season_events)
WHERE session_id IS NOT NULL AND event_name IN ('view_item', 'purchase')
GROUP BY 1, 2
