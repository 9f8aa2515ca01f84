-- The five quality checks, one row per cell.
-- uses: dq_missing_identifiers, dq_purchase_quality, dq_duplicate_transactions
-- uses: dq_revenue_reconciliation, dq_session_grain
SELECT 'dq_missing_identifiers' AS result, *
FROM (
    SELECT NULL::VARCHAR AS row_key, COLUMNS(*)::DOUBLE
    FROM dq_missing_identifiers
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'dq_purchase_quality' AS result, *
FROM (
    SELECT NULL::VARCHAR AS row_key, COLUMNS(*)::DOUBLE
    FROM dq_purchase_quality
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'dq_duplicate_transactions' AS result, *
FROM (
    SELECT transaction_id::VARCHAR AS row_key, COLUMNS(* EXCLUDE (transaction_id))::DOUBLE
    FROM dq_duplicate_transactions
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'dq_revenue_reconciliation' AS result, *
FROM (
    SELECT month::VARCHAR AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE
    FROM dq_revenue_reconciliation
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL BY NAME
SELECT 'dq_session_grain' AS result, *
FROM (
    SELECT month::VARCHAR AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE
    FROM dq_session_grain
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
