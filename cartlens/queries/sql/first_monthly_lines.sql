-- Each shop's first line for each month.
-- uses: load_mart_csv
SELECT *
FROM load_mart_csv
WHERE mart = 'monthly_kpi'
QUALIFY line_no = min(line_no) OVER (PARTITION BY shop_id, period)
