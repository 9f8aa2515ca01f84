-- Purchases and revenue per date, with and without repeats.
-- uses: season_events
WITH purchases AS (
    SELECT
        event_dt, coalesce(amount, 0) AS paid,
        coalesce(transaction_id, '') IN ('', '(not set)') AS is_unidentified,
        NOT is_unidentified AND row_number() OVER (
            PARTITION BY transaction_id ORDER BY event_dt, event_timestamp NULLS LAST, amount NULLS LAST
        ) > 1 AS is_repeat
    FROM season_events
    WHERE is_purchase
)
SELECT
    event_dt AS date, count(*) AS purchase_events,
    count(*) FILTER (is_repeat) AS repeat_events,
    count(*) FILTER (is_unidentified) AS unidentified_events,
    sum(paid) AS reported_revenue,
    sum(if(is_repeat, paid, 0)) AS repeat_revenue,
    sum(if(is_repeat, 0, paid)) AS net_revenue
FROM purchases
GROUP BY ALL
