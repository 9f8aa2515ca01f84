-- A CSV export reads back as the mart itself.
-- uses: daily_segment_mart
SELECT * FROM daily_segment_mart
