-- The totals of each operations view.
-- uses: selected_month_totals
SELECT v.view_id, coalesce(COLUMNS(t.* EXCLUDE (view_id, month)), 0)
FROM operations_views v
LEFT JOIN selected_month_totals t ON t.view_id = v.view_id AND strftime(t.month, '%Y-%m') = v.report_month
