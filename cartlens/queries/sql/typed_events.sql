-- The events, each marked as that of a new or a returning user.
-- uses: season_events
SELECT e.*, if(e.event_dt = f.first_date, 'New', 'Returning') AS user_type
FROM season_events e
LEFT JOIN (SELECT user_pseudo_id, min(event_dt) AS first_date FROM season_events GROUP BY ALL) f
    USING (user_pseudo_id)
