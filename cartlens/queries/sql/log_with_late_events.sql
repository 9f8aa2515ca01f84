-- The log and the late events together; only the late ones have a delivery time.
SELECT * FROM shop_events
UNION ALL BY NAME
SELECT * FROM late_events
