-- The lines of every export, cell by cell and then put together again.
WITH files AS (
    SELECT
        shop_id, mart,
        regexp_split_to_array(regexp_replace(body, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '\r?\n') AS lines
    FROM dashboard_exports UNPIVOT (
        body FOR mart IN (
            daily_kpi_csv AS daily_kpi, monthly_kpi_csv AS monthly_kpi, daily_segment_csv AS daily_segment
        )
    )
),
numbered AS (
    SELECT shop_id, mart, lines[1] AS header, unnest(range(len(lines)))::INT AS line_no, unnest(lines) AS line
    FROM files
),
cells AS (
    SELECT
        shop_id, mart, line_no, unnest(string_split(header, ',')) AS name, unnest(string_split(line, ',')) AS cell,
        generate_subscripts(string_split(header, ','), 1) AS place
    FROM numbered
    WHERE line_no > 0
),
typed AS (
    SELECT
        *,
        nullif(cell, '') AS text,
        CASE WHEN regexp_full_match(cell, ' *\d{1,18} *') THEN cell::BIGINT END AS whole,
        CASE
            WHEN regexp_full_match(cell, ' *-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN cell::DOUBLE
        END AS figure,
        CASE
            WHEN cell LIKE '0000%' THEN NULL
            WHEN mart <> 'monthly_kpi' AND name = 'date' AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')
            THEN try_cast(cell AS DATE)
            WHEN mart = 'monthly_kpi' AND name = 'month' AND regexp_full_match(cell, '\d{4}-\d\d(-01)?')
            THEN try_cast(cell[:7] || '-01' AS DATE)
        END AS day
    FROM cells
    QUALIFY place = max(place) OVER (PARTITION BY shop_id, mart, name)
)
SELECT
    shop_id, mart, line_no, max(day) AS period,
    max(text) FILTER (name = 'device_category') AS device_category,
    max(text) FILTER (name = 'source') AS source,
    max(text) FILTER (name = 'medium') AS medium,
    max(text) FILTER (name = 'source_medium') AS source_medium,
    max(text) FILTER (name = 'channel_group') AS channel_group,
    max(text) FILTER (name = 'user_type') AS user_type,
    max(whole) FILTER (name = 'sessions') AS sessions,
    max(whole) FILTER (name = 'users') AS users,
    max(whole) FILTER (name = 'purchasers') AS purchasers,
    max(whole) FILTER (name = 'purchase_sessions') AS purchase_sessions,
    max(whole) FILTER (name = 'orders') AS orders,
    max(figure) FILTER (name = 'revenue') AS revenue,
    max(figure) FILTER (name = 'session_cvr') AS session_cvr,
    max(figure) FILTER (name = 'user_cvr') AS user_cvr,
    max(figure) FILTER (name = 'aov') AS aov,
    max(figure) FILTER (name = 'revenue_per_session') AS revenue_per_session
FROM typed
GROUP BY shop_id, mart, line_no
HAVING period IS NOT NULL
