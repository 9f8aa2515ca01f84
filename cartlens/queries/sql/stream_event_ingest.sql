-- The feed lines per status and day.
-- uses: ingest_event_feed
SELECT
    status, event_dt, count(*) AS line_count, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_name = 'purchase') AS purchase_events,
    coalesce(sum(purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue
FROM ingest_event_feed
GROUP BY ALL
