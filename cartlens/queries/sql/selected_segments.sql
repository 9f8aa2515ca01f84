-- Each operations view with the segment rows of any month that pass its three filters.
-- uses: daily_segment_mart
SELECT v.view_id, v.report_month, s.*, date_trunc('month', s.date)::DATE AS month
FROM operations_views v
JOIN daily_segment_mart s
    ON v.channel_group IN ('All', s.channel_group)
    AND v.device_category IN ('All', s.device_category)
    AND v.user_type IN ('All', s.user_type)
