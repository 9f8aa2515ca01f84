-- The daily mart summed by month.
-- uses: daily_kpi_mart
SELECT
    date_trunc('month', date)::DATE AS month,
    sum(COLUMNS('^(sessions|users|purchasers|purchase_sessions|orders)$'))::BIGINT,
    sum(revenue) AS revenue
FROM daily_kpi_mart
GROUP BY ALL
