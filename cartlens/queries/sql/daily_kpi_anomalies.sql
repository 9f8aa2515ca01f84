-- Each channel's daily metrics against the 28 days before.
-- uses: daily_segment_mart
WITH days AS (
    SELECT
        channel_group, date, coalesce(sum(revenue), 0) AS revenue, sum(sessions)::DOUBLE AS sessions,
        coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr
    FROM daily_segment_mart
    GROUP BY ALL
),
points AS (
    SELECT * FROM days UNPIVOT (value FOR metric IN (revenue, sessions, session_cvr))
),
baselines AS (
    SELECT
        p.channel_group, p.metric, p.date, p.value, count(b.value)::INT AS baseline_days,
        CASE WHEN baseline_days >= 7 THEN avg(b.value) END AS baseline_mean,
        CASE WHEN baseline_days >= 7 THEN stddev_samp(b.value) END AS baseline_stddev
    FROM points p
    LEFT JOIN points b
        ON b.channel_group = p.channel_group AND b.metric = p.metric AND p.date - b.date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3, 4
)
SELECT
    *,
    CASE
        WHEN baseline_stddev IS NULL OR baseline_stddev < 0.000001 THEN 'unknown'
        WHEN round((value - baseline_mean) / baseline_stddev, 6) > 3 THEN 'spike'
        WHEN round((value - baseline_mean) / baseline_stddev, 6) < -3 THEN 'drop'
        ELSE 'normal'
    END AS signal
FROM baselines
