-- The daily sums of each operations view.
-- uses: selected_segments
SELECT
    view_id, date,
    sum(COLUMNS('^(sessions|purchase_sessions|orders)$'))::BIGINT,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(purchase_sessions) / nullif(sum(sessions), 0), 0) AS session_cvr,
    coalesce(sum(revenue) / nullif(sum(purchase_sessions), 0), 0) AS aov,
    coalesce(sum(revenue) / nullif(sum(sessions), 0), 0) AS revenue_per_session
FROM selected_segments
WHERE strftime(date, '%Y-%m') = report_month
GROUP BY ALL
