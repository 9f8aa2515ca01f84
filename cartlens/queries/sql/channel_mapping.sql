-- Events and users per source and medium.
-- uses: season_events
SELECT
    source, medium, source_medium, channel_group,
    count(*) AS event_count, count(DISTINCT user_pseudo_id) AS user_count
FROM season_events
GROUP BY ALL
