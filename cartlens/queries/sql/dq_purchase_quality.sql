-- Purchases against their transaction ids.
-- uses: season_events
SELECT
    count(*) FILTER (is_purchase) AS purchase_events,
    purchase_events - count(transaction_id) FILTER (is_purchase) AS purchase_events_without_transaction_id,
    count(DISTINCT transaction_id) FILTER (is_purchase) AS distinct_transaction_ids,
    sum(amount) AS purchase_revenue
FROM season_events
