-- Events per date and state of their session parameter.
-- uses: season_events
SELECT
    event_dt,
    CASE
        WHEN len(entries) > 1 THEN 'repeated'
        WHEN coalesce(len(entries), 0) = 0 THEN 'absent'
        WHEN entries[1].value.int_value IS NULL AND entries[1].value.string_value IS NOT NULL THEN 'text_only'
        WHEN entries[1].value.int_value IS NULL THEN 'no_value'
        WHEN user_pseudo_id IS NULL THEN 'no_user'
        ELSE 'ok'
    END AS status,
    count(*) AS event_count,
    count(*) FILTER (is_purchase) AS purchase_events,
    coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id') AS entries FROM season_events)
GROUP BY ALL
