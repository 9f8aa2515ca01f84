-- The log together with the feed's events from February on, each line once.
SELECT * FROM shop_events
UNION ALL BY NAME
SELECT unnest(event)
FROM (
    SELECT json_transform(body, '{
        "event_date": "VARCHAR", "event_timestamp": "BIGINT", "event_name": "VARCHAR", "user_pseudo_id": "VARCHAR",
        "event_params": [{"key": "VARCHAR", "value": {"string_value": "VARCHAR", "int_value": "BIGINT"}}],
        "device": {"category": "VARCHAR"},
        "traffic_source": {"source": "VARCHAR", "medium": "VARCHAR"},
        "ecommerce": {"transaction_id": "VARCHAR", "purchase_revenue": "DOUBLE"}
    }') AS event
    FROM (SELECT DISTINCT line_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM event_feed)
)
WHERE event.event_date >= '20210201'
