-- The number of rows in each output of the refresh.
-- uses: source_profile_run, quality_audit_run, build_marts, mart_validation_run
SELECT * FROM (
    SELECT 1, 'profile', 'profile_coverage', count(*) FROM profile_coverage
    UNION ALL SELECT 1, 'profile', 'profile_event_mix', count(*) FROM profile_event_mix
    UNION ALL SELECT 1, 'profile', 'profile_monthly_kpi', count(*) FROM profile_monthly_kpi
    UNION ALL SELECT 1, 'profile', 'profile_daily_completeness', count(*) FROM profile_daily_completeness
    UNION ALL SELECT 2, 'audit', 'dq_missing_identifiers', count(*) FROM dq_missing_identifiers
    UNION ALL SELECT 2, 'audit', 'dq_purchase_quality', count(*) FROM dq_purchase_quality
    UNION ALL SELECT 2, 'audit', 'dq_duplicate_transactions', count(*) FROM dq_duplicate_transactions
    UNION ALL SELECT 2, 'audit', 'dq_revenue_reconciliation', count(*) FROM dq_revenue_reconciliation
    UNION ALL SELECT 2, 'audit', 'dq_session_grain', count(*) FROM dq_session_grain
    UNION ALL SELECT 3, 'build', mart, row_count FROM build_marts
    UNION ALL SELECT 4, 'validate', 'validate_mart_summary', count(*) FROM validate_mart_summary
    UNION ALL SELECT 4, 'validate', 'validate_monthly_rollup', count(*) FROM validate_monthly_rollup
    UNION ALL SELECT 4, 'validate', 'validate_raw_vs_mart', count(*) FROM validate_raw_vs_mart
    UNION ALL SELECT 5, 'export', mart, row_count FROM build_marts
) outputs (stage_no, stage, output, row_count)
