-- The changes of the card metrics, with unit and direction.
-- uses: card_changes
SELECT
    view_id, position, metric, if(metric = 'session_cvr', 'point', 'relative') AS unit,
    previous_value, current_value, change, (round(change, 9) < 0) IS TRUE AS is_negative
FROM card_changes
WHERE previous_value IS NOT NULL
