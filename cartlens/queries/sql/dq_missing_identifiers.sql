-- Events without a user or a session.
-- uses: season_events
SELECT
    count(*) AS events,
    events - count(user_pseudo_id) AS null_user_pseudo_id_events,
    events - count(session_id) AS null_session_id_events
FROM season_events
