-- The change in order value from December to January as four effects, per channel and overall.
-- uses: season_events
WITH purchases AS (
    SELECT
        month, session_id, [channel_group, 'All'] AS channels, coalesce(purchase_revenue, 0) AS paid,
        list_filter(items, lambda i: i.price * i.quantity IS NOT NULL) AS priced,
        coalesce(list_sum(list_transform(priced, lambda i: i.quantity)), 0) AS units,
        coalesce(list_sum(list_transform(priced, lambda i: i.price * i.quantity)), 0) AS worth
    FROM season_events
    WHERE is_purchase
),
figures AS (
    SELECT
        month, channel_group, count(DISTINCT session_id) AS orders,
        sum(paid) / orders AS aov, sum(units) / orders AS basket, sum(worth) / nullif(sum(units), 0) AS unit_value,
        sum(if(paid = 0, paid - worth, 0)) / orders AS missing, sum(if(paid = 0, 0, paid - worth)) / orders AS adjusted
    FROM (SELECT *, unnest(channels) AS channel_group FROM purchases)
    GROUP BY 1, 2
    HAVING orders > 0
)
SELECT
    channel_group, p.aov AS previous_aov, c.aov AS current_aov,
    (c.basket - p.basket) * (c.unit_value + p.unit_value) / 2 AS basket_effect,
    (c.unit_value - p.unit_value) * (c.basket + p.basket) / 2 AS unit_value_effect,
    c.missing - p.missing AS missing_amount_effect,
    c.adjusted - p.adjusted AS adjustment_effect
FROM figures p JOIN figures c USING (channel_group)
WHERE p.month = DATE '2020-12-01' AND c.month = DATE '2021-01-01'
