-- The mean effect of each factor over all six orders of switching.
-- uses: daily_segment_mart
WITH months AS (
    SELECT
        date_trunc('month', date)::DATE AS month, channel_group, coalesce(sum(revenue), 0) AS total,
        CASE WHEN sum(purchase_sessions) > 0
            THEN [sum(sessions), sum(purchase_sessions) / sum(sessions), total / sum(purchase_sessions)]
        END AS factors
    FROM daily_segment_mart
    GROUP BY 1, 2
),
switching AS (
    SELECT
        new.month, new.channel_group, old.total AS previous_revenue, new.total AS current_revenue,
        old.factors AS was, new.factors AS now,
        unnest([[1, 2, 3], [1, 3, 2], [2, 1, 3], [2, 3, 1], [3, 1, 2], [3, 2, 1]]) AS turn
    FROM months new
    JOIN months old ON old.channel_group = new.channel_group AND old.month + INTERVAL 1 MONTH = new.month
)
SELECT
    month, channel_group, previous_revenue, current_revenue,
    avg((now[1] - was[1]) * if(turn[2] < turn[1], now, was)[2] * if(turn[3] < turn[1], now, was)[3])
        AS sessions_effect,
    avg((now[2] - was[2]) * if(turn[1] < turn[2], now, was)[1] * if(turn[3] < turn[2], now, was)[3])
        AS cvr_effect,
    avg((now[3] - was[3]) * if(turn[1] < turn[3], now, was)[1] * if(turn[2] < turn[3], now, was)[2])
        AS aov_effect
FROM switching
GROUP BY ALL
