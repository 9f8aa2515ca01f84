-- The season carried nine days into February.
SELECT DATE '2020-11-01' AS first_day, DATE '2021-02-09' AS last_day
