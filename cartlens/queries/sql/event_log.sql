-- The nested events that the other statements read.
SELECT * FROM shop_events
