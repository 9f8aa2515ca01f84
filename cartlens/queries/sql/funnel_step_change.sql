-- The links ranked by their fall from December to January.
-- uses: funnel_dropoff
SELECT *, (row_number() OVER (ORDER BY round(point_change, 9) NULLS LAST, step_no))::INT AS fall_rank
FROM (
    SELECT
        step_no, step, old.conversion_rate AS previous_rate, new.conversion_rate AS current_rate,
        current_rate - previous_rate AS point_change
    FROM funnel_dropoff old
    JOIN funnel_dropoff new USING (step_no, step)
    WHERE old.month = DATE '2020-12-01' AND new.month = DATE '2021-01-01'
)
