-- The daily figures without and with the late events.
-- uses: log_with_late_events as event_log, season_events
SELECT
    event_dt AS date, count(delivered_at) AS late_events,
    count(DISTINCT session_id) FILTER (delivered_at IS NULL) AS reported_sessions,
    count(DISTINCT session_id) FILTER (delivered_at IS NULL AND is_purchase) AS reported_orders,
    coalesce(sum(amount) FILTER (delivered_at IS NULL), 0) AS reported_revenue,
    count(DISTINCT session_id) AS restated_sessions,
    count(DISTINCT session_id) FILTER (is_purchase) AS restated_orders,
    coalesce(sum(amount), 0) AS restated_revenue
FROM season_events
GROUP BY ALL
