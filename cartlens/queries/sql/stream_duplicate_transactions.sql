-- Transaction ids on several purchases, with their first and last date.
-- uses: season_events
SELECT
    transaction_id, count(transaction_id) AS purchase_event_count, sum(amount) AS revenue_sum,
    min(event_dt) AS first_date, max(event_dt) AS last_date
FROM season_events
WHERE is_purchase
GROUP BY ALL
HAVING count(transaction_id) > 1
