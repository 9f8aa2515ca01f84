-- The five products of each category that lost most from December to January.
-- uses: season_events
WITH products AS (
    SELECT
        coalesce(item.item_category, '(not set)') AS item_category, item.item_id AS item_id,
        coalesce(sum(item.price * item.quantity) FILTER (month = DATE '2020-12-01'), 0) AS previous_revenue,
        coalesce(sum(item.price * item.quantity) FILTER (month = DATE '2021-01-01'), 0) AS current_revenue,
        current_revenue - previous_revenue AS loss
    FROM (SELECT month, unnest(items) AS item FROM season_events WHERE is_purchase)
    GROUP BY 1, 2
)
SELECT
    item_category,
    (row_number() OVER (PARTITION BY item_category ORDER BY round(loss, 6), item_id))::INT AS loss_rank,
    * EXCLUDE (item_category)
FROM products
WHERE item_id IS NOT NULL AND round(loss, 6) < 0
QUALIFY loss_rank <= 5
