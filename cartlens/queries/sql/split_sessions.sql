-- Sessions with several dates or segments.
-- uses: season_events
SELECT
    session_id, min(event_dt) AS first_date, max(event_dt) AS last_date, count(*) AS event_count,
    count(DISTINCT event_dt) AS date_count,
    count(DISTINCT month) AS month_count,
    count(DISTINCT [device_category, source, medium]) AS segment_count,
    count(DISTINCT event_dt) FILTER (is_purchase) AS purchase_date_count
FROM season_events
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING date_count > 1 OR segment_count > 1
