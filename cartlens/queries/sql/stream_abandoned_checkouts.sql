-- Checkouts without a purchase in the next 30 minutes.
-- uses: season_events
SELECT session_id, event_timestamp AS checkout_timestamp, min(event_dt) AS event_dt
FROM season_events checkout
WHERE event_name = 'begin_checkout' AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM season_events later
        WHERE later.is_purchase AND later.session_id = checkout.session_id
            AND later.event_timestamp - checkout.event_timestamp BETWEEN 0 AND 1800000000
    )
GROUP BY ALL
