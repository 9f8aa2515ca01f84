-- All events by the state of their date.
SELECT
    CASE
        WHEN coalesce(event_date, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(event_date, '[0-9]{8}') THEN 'misspelled'
        WHEN coalesce(year(try_strptime(event_date, '%Y%m%d')), 0) = 0 THEN 'impossible'
        WHEN event_date < '20201101' THEN 'before_range'
        WHEN event_date > '20210131' THEN 'after_range'
        ELSE 'in_range'
    END AS status,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'purchase') AS purchase_events,
    coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue,
    min(event_date) AS example
FROM shop_events
GROUP BY ALL
