-- The three validations, one row per cell.
-- uses: validate_mart_summary, validate_monthly_rollup, validate_raw_vs_mart
SELECT 'validate_mart_summary' AS result, *
FROM (
    SELECT NULL::VARCHAR AS row_key, COLUMNS(* EXCLUDE (min_date, max_date))::DOUBLE
    FROM validate_mart_summary
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'validate_mart_summary' AS result, 'min_date' AS measure, min_date AS date_value
FROM validate_mart_summary
UNION ALL BY NAME
SELECT 'validate_mart_summary' AS result, 'max_date' AS measure, max_date AS date_value
FROM validate_mart_summary
UNION ALL BY NAME
SELECT 'validate_monthly_rollup' AS result, *
FROM (
    SELECT month::VARCHAR AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE
    FROM validate_monthly_rollup
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'validate_raw_vs_mart' AS result, *
FROM (
    SELECT month::VARCHAR AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE
    FROM validate_raw_vs_mart
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
