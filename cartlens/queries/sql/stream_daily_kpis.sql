-- The streamed daily mart equals the built one.
-- uses: daily_kpi_mart
SELECT * FROM daily_kpi_mart
