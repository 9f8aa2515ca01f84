-- The days that the marts cover.
SELECT DATE '2020-11-01' AS first_day, DATE '2021-01-31' AS last_day
