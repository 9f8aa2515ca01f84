-- Sessions per step under the three definitions of the funnel.
-- uses: monthly_sessions
WITH viewed AS (
    SELECT month, session_id, min(event_timestamp) AS since
    FROM season_events
    WHERE event_name = 'view_item'
    GROUP BY ALL
),
carted AS (
    SELECT month, session_id, min(event_timestamp) AS since
    FROM season_events JOIN viewed USING (month, session_id)
    WHERE event_name = 'add_to_cart' AND event_timestamp >= since
    GROUP BY ALL
),
checked_out AS (
    SELECT month, session_id, min(event_timestamp) AS since
    FROM season_events JOIN carted USING (month, session_id)
    WHERE event_name = 'begin_checkout' AND event_timestamp >= since
    GROUP BY ALL
),
bought AS (
    SELECT month, session_id, min(event_timestamp) AS since
    FROM season_events JOIN checked_out USING (month, session_id)
    WHERE event_name = 'purchase' AND event_timestamp >= since
    GROUP BY ALL
),
steps AS (
    SELECT
        month, names, depth, unnest([1, 2, 3, 4]) AS step_no,
        unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name,
        unnest([viewed.since, carted.since, checked_out.since, bought.since]) AS reached_at
    FROM monthly_sessions
    LEFT JOIN viewed USING (month, session_id)
    LEFT JOIN carted USING (month, session_id)
    LEFT JOIN checked_out USING (month, session_id)
    LEFT JOIN bought USING (month, session_id)
)
SELECT
    month, step_no, event_name,
    count(*) FILTER (event_name IN names) AS independent_sessions,
    count(*) FILTER (depth >= step_no) AS cumulative_sessions,
    count(reached_at) AS ordered_sessions
FROM steps
GROUP BY ALL
