-- Events and users per event name.
-- uses: season_events
SELECT event_name, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS user_count
FROM season_events
GROUP BY ALL
