-- The KPI cards of each operations view.
-- uses: card_changes
SELECT view_id, metric, current_value AS value, change, previous_value IS NOT NULL AS has_benchmark, is_exact
FROM card_changes
