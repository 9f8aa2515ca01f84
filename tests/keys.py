"""Unique key columns of each query result. An empty key means a single-row result; flattened events have no key."""

RESULT_KEYS = {
    "daily_kpi_mart": "date",
    "daily_funnel_mart": "date device_category source medium",
    "daily_segment_mart": "date device_category source medium user_type",
    "monthly_kpi_mart": "month",
    "monthly_funnel_mart": "month",
    "current_month_kpi_mart": "current_month",
    "build_marts": "mart",
    "validate_marts_agree": "month total",
    "export_marts_csv": "date device_category source medium user_type",
    "full_refresh_run": "stage output",
    "merge_late_events": "date device_category source medium user_type",
    "feed_to_marts_run": "mart period user_type",
    "scan_event_shards": "event_dt",
    "ingest_event_feed": "line_id",
    "load_mart_csv": "shop_id mart line_no",
    "source_profile_run": "result row_key measure",
    "quality_audit_run": "result row_key measure",
    "mart_validation_run": "result row_key measure",
    "profile_coverage": "",
    "profile_event_mix": "event_name",
    "profile_monthly_kpi": "month",
    "profile_daily_completeness": "event_dt",
    "channel_mapping": "source medium",
    "dq_event_dates": "status",
    "dq_missing_identifiers": "",
    "dq_purchase_quality": "",
    "dq_duplicate_transactions": "transaction_id",
    "dq_revenue_reconciliation": "month",
    "dq_session_grain": "month",
    "dq_session_parameter": "event_dt status",
    "tracking_gaps": "device_category signal gap_start",
    "duplicate_revenue_impact": "date",
    "split_sessions": "session_id",
    "late_event_impact": "date",
    "validate_mart_summary": "",
    "validate_monthly_rollup": "month",
    "validate_raw_vs_mart": "month",
    "revenue_identity_check": "date device_category source medium user_type",
    "segment_totals": "view_id",
    "segment_daily_series": "view_id date",
    "daily_trend": "view_id date",
    "kpi_context": "view_id period",
    "kpi_scorecard": "view_id metric",
    "kpi_decomposition": "view_id metric",
    "segment_risk": "view_id risk_rank",
    "dimension_values": "dimension position",
    "period_totals": "view_id",
    "weekday_seasonality": "view_id weekday_index",
    "kpi_trend": "view_id period_start",
    "period_detail": "view_id metric",
    "mart_report_run": "result view_id row_key measure",
    "date_range_report": "view_id range_start range_end panel period_start",
    "weekly_rollup": "shop_id week_start",
    "monthly_rollup": "shop_id month",
    "operations_dashboard": "shop_id panel position",
    "trend_dashboard": "shop_id panel position",
    "export_consistency_check": "shop_id month",
    "moving_average": "device_category source medium user_type metric date",
    "period_delta": "device_category source medium user_type metric date",
    "series_extremes": "device_category source medium user_type metric",
    "trailing_period_comparison": "metric",
    "weekly_kpi_change": "week_start",
    "rolling_distinct_kpis": "date window_days",
    "exact_kpi_cube": "month rollup_level channel_group device_category user_type",
    "approx_period_distincts": "grain period_start channel_group",
    "daily_kpi_anomalies": "channel_group metric date",
    "daily_sessions_forecast": "channel_group date",
    "revenue_drop_diagnosis": "level",
    "diagnosis_action_list": "area priority",
    "revenue_factor_attribution": "month channel_group",
    "kpi_change_intervals": "metric",
    "approx_order_value_quantiles": "month percentile",
    "session_step_flags": "event_dt session_id",
    "funnel_dropoff": "month step_no",
    "weekly_funnel_trend": "week_start channel_group device_category",
    "funnel_step_change": "step_no",
    "period_funnel_comparison": "comparison step_no",
    "segment_funnel_change": "channel_group device_category user_type step_no",
    "funnel_definition_comparison": "month step_no",
    "segment_cvr_change": "breakdown segment subsegment",
    "cvr_mix_rate_split": "channel_group device_category user_type",
    "segment_drilldown_path": "channel_group depth",
    "conversion_driver_model": "dimension value",
    "item_category_drilldown": "month item_category",
    "category_cvr_change": "item_category breakdown segment",
    "order_value_drivers": "channel_group",
    "product_revenue_losses": "item_category loss_rank",
    "user_first_seen": "user_pseudo_id",
    "new_user_cohorts": "cohort_week week_offset",
    "linked_visitors": "user_pseudo_id",
    "approx_channel_overlap": "month channel_a channel_b",
    "purchase_chance_by_event": "month event_name",
    "session_purchase_propensity": "session_id",
    "stream_event_ingest": "status event_dt",
    "stream_daily_kpis": "date",
    "stream_monthly_funnel": "month",
    "stream_new_returning_users": "date",
    "stream_duplicate_transactions": "transaction_id",
    "stream_abandoned_checkouts": "session_id checkout_timestamp",
}
