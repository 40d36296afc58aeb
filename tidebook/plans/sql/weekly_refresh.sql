-- reads released_figures in place of raw_figures
-- reads ingest_ref_commodity in place of ref_commodity
-- reads ingest_ref_country in place of ref_country
SELECT model AS object_name, layer, row_count, total_value_usd, count(*) FILTER (failures > 0) AS failed_tests
FROM build_models
LEFT JOIN dq_report USING (model)
GROUP BY ALL
UNION ALL
SELECT table_name, 'raw', row_count, NULL, 0 FROM raw_row_counts
