-- Every cell of the eight reports of the saved selections.
-- uses: kpi_scorecard, kpi_decomposition, daily_trend, segment_risk
-- uses: period_totals, kpi_trend, period_detail, weekday_seasonality
SELECT
    result, (cells ->> 'view_id')::BIGINT AS view_id, cells ->> key_column AS row_key, measure,
    if(kind IN ('DOUBLE', 'BIGINT', 'UBIGINT'), cells ->> measure, NULL)::DOUBLE AS value,
    if(kind IN ('VARCHAR', 'BOOLEAN'), cells ->> measure, NULL) AS text_value
FROM (
    SELECT *, json_type(cells -> measure) AS kind
    FROM (
        SELECT *, unnest(json_keys(cells)) AS measure
        FROM (
            SELECT 'kpi_scorecard', 'metric', to_json(r) FROM kpi_scorecard r
            UNION ALL SELECT 'kpi_decomposition', 'metric', to_json(r) FROM kpi_decomposition r
            UNION ALL SELECT 'daily_trend', 'date', to_json(r) FROM daily_trend r
            UNION ALL SELECT 'segment_risk', 'risk_rank', to_json(r) FROM segment_risk r
            UNION ALL SELECT 'period_totals', 'none', to_json(r) FROM period_totals r
            UNION ALL SELECT 'kpi_trend', 'period_start', to_json(r) FROM kpi_trend r
            UNION ALL SELECT 'period_detail', 'metric', to_json(r) FROM period_detail r
            UNION ALL SELECT 'weekday_seasonality', 'weekday_index', to_json(r) FROM weekday_seasonality r
        ) report_rows (result, key_column, cells)
    )
)
WHERE measure NOT IN ('view_id', key_column)
