-- The four profiles, one row per cell.
-- uses: profile_coverage, profile_event_mix, profile_monthly_kpi, profile_daily_completeness
SELECT 'profile_coverage' AS result, *
FROM (
    SELECT NULL::VARCHAR AS row_key, COLUMNS(* EXCLUDE (min_event_date, max_event_date))::DOUBLE
    FROM profile_coverage
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'profile_coverage' AS result, 'min_event_date' AS measure, min_event_date AS date_value
FROM profile_coverage
UNION ALL BY NAME
SELECT 'profile_coverage' AS result, 'max_event_date' AS measure, max_event_date AS date_value
FROM profile_coverage
UNION ALL BY NAME
SELECT 'profile_event_mix' AS result, *
FROM (
    SELECT event_name::VARCHAR AS row_key, COLUMNS(* EXCLUDE (event_name))::DOUBLE
    FROM profile_event_mix
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'profile_monthly_kpi' AS result, *
FROM (
    SELECT month::VARCHAR AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE
    FROM profile_monthly_kpi
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'profile_daily_completeness' AS result, *
FROM (
    SELECT event_dt::VARCHAR AS row_key, COLUMNS(* EXCLUDE (event_dt))::DOUBLE
    FROM profile_daily_completeness
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
