-- One flat row per event.
-- uses: season_events
SELECT
    event_dt, event_timestamp, user_pseudo_id, event_name, device_category, source, medium,
    source_medium, channel_group, transaction_id, purchase_revenue, session_id
FROM season_events
