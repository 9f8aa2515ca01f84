-- Purchases, transaction ids and revenue per month.
-- uses: season_events
SELECT
    month,
    count(*) FILTER (is_purchase) AS purchase_events,
    count(DISTINCT transaction_id) FILTER (is_purchase) AS distinct_transaction_ids,
    sum(amount) AS revenue_from_events
FROM season_events
GROUP BY ALL
