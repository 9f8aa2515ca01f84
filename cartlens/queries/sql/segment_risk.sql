-- The six worst segments of each operations view.
-- uses: selected_segments
WITH revenues AS (
    SELECT
        view_id, channel_group, device_category, user_type,
        coalesce(sum(revenue) FILTER (strftime(month + INTERVAL 1 MONTH, '%Y-%m') = report_month), 0)
            AS previous_revenue,
        coalesce(sum(revenue) FILTER (strftime(month, '%Y-%m') = report_month), 0) AS current_revenue,
        current_revenue - previous_revenue AS loss
    FROM selected_segments
    WHERE report_month IN (SELECT strftime(date, '%Y-%m') FROM daily_segment_mart)
    GROUP BY 1, 2, 3, 4
)
SELECT
    view_id,
    (row_number() OVER (
        PARTITION BY view_id ORDER BY round(loss, 6), channel_group, device_category NULLS FIRST, user_type
    ))::INT AS risk_rank,
    * EXCLUDE (view_id),
    coalesce(loss / nullif(previous_revenue, 0), 0) AS change
FROM revenues
WHERE previous_revenue > 0 OR current_revenue > 0
QUALIFY risk_rank <= 6
