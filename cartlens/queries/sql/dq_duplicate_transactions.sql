-- Transaction ids on several purchases.
-- uses: stream_duplicate_transactions
SELECT * EXCLUDE (first_date, last_date) FROM stream_duplicate_transactions
