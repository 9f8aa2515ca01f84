-- The segment rows of December and January.
-- uses: daily_segment_mart
SELECT *, date >= DATE '2021-01-01' AS is_current
FROM daily_segment_mart
WHERE date >= DATE '2020-12-01'
