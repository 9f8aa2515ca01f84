-- What each daily shard of the range holds.
-- uses: season_events
SELECT
    event_dt, count(*) AS event_count,
    sum(coalesce(len(event_params), 0))::BIGINT AS param_count,
    sum(coalesce(len(items), 0))::BIGINT AS item_count,
    min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM season_events
GROUP BY ALL
