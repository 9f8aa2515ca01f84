-- From each channel, the chain of filters with the largest losses.
-- uses: compared_segments
WITH RECURSIVE cells AS (
    SELECT
        channel_group, is_current, coalesce(revenue, 0) AS revenue,
        [
            {'dimension': 'device_category', 'value': device_category}, {'dimension': 'medium', 'value': medium},
            {'dimension': 'source', 'value': source}, {'dimension': 'user_type', 'value': user_type}
        ] AS filters,
        list_transform(filters, lambda f: to_json(f)::VARCHAR) AS tags
    FROM compared_segments
),
path AS (
    SELECT DISTINCT
        channel_group, 0 AS depth, NULL::VARCHAR AS dimension, NULL::VARCHAR AS value,
        0::DOUBLE AS previous_revenue, 0::DOUBLE AS current_revenue, []::VARCHAR[] AS chosen
    FROM cells
    UNION ALL
    SELECT *
    FROM (
        SELECT
            channel_group, depth + 1, candidate.dimension AS name, candidate.value AS pick,
            sum(if(is_current, 0, revenue)) AS old, sum(if(is_current, revenue, 0)) AS new,
            list_append(chosen, tag)
        FROM path
        JOIN (SELECT *, unnest(filters) AS candidate, unnest(tags) AS tag FROM cells) USING (channel_group)
        WHERE list_has_all(tags, chosen) AND tag NOT IN chosen
        GROUP BY ALL
    )
    WHERE round(new - old, 6) < 0
    QUALIFY row_number() OVER (PARTITION BY channel_group ORDER BY round(new - old, 6), name, pick NULLS FIRST) = 1
)
SELECT * EXCLUDE (chosen), current_revenue - previous_revenue AS loss
FROM path
WHERE depth > 0
