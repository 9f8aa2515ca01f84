-- Events and users per date.
-- uses: season_events
SELECT event_dt, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS user_count
FROM season_events
GROUP BY ALL
