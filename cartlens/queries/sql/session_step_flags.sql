-- Each session on each of its dates, with the segment of its first event and its steps.
-- uses: season_events
SELECT
    event_dt, session_id, device_category, source, medium,
    count(*) OVER whole AS event_count,
    count(*) FILTER (event_name = 'session_start') OVER whole > 0 AS has_session_start,
    count(*) FILTER (event_name = 'view_item') OVER whole > 0 AS has_view_item,
    count(*) FILTER (event_name = 'add_to_cart') OVER whole > 0 AS has_add_to_cart,
    count(*) FILTER (event_name = 'begin_checkout') OVER whole > 0 AS has_begin_checkout,
    count(*) FILTER (event_name = 'purchase') OVER whole > 0 AS has_purchase
FROM season_events
WHERE session_id IS NOT NULL
WINDOW whole AS (PARTITION BY event_dt, session_id)
QUALIFY row_number() OVER (
    whole ORDER BY event_timestamp NULLS FIRST, device_category NULLS FIRST, source, medium
) = 1
