-- Runs of days on which a device lacks a signal.
-- uses: season_events
WITH days AS (
    SELECT device_category, DATE '2020-11-01' + unnest(range(92))::INT AS day
    FROM (SELECT DISTINCT device_category FROM season_events)
),
expected AS (
    SELECT *, unnest(['session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase', 'revenue']) AS signal
    FROM days
),
recorded AS (
    SELECT
        device_category, event_dt, count(*) AS events, list(DISTINCT event_name) AS names,
        bool_or(amount <> 0) AS has_revenue
    FROM season_events
    GROUP BY ALL
),
missing AS (
    SELECT
        e.*, coalesce(events, 0) AS events,
        day - (row_number() OVER (PARTITION BY e.device_category, signal ORDER BY day))::INT AS run
    FROM expected e
    LEFT JOIN recorded r ON r.device_category IS NOT DISTINCT FROM e.device_category AND r.event_dt = e.day
    WHERE if(signal = 'revenue', has_revenue, list_contains(names, signal)) IS NOT TRUE
)
SELECT
    device_category, signal, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
    sum(events)::BIGINT AS other_events
FROM missing
GROUP BY device_category, signal, run
