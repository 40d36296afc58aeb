WITH mart_rows AS (
    SELECT 'mart_trade_combined' AS model, * FROM mart_trade_combined
    UNION ALL BY NAME
    SELECT 'mart_top_exporters' AS model, *, total_export_value_usd AS value_usd FROM mart_top_exporters
    UNION ALL BY NAME
    SELECT 'mart_price_trends' AS model, *, global_total_value_usd AS value_usd FROM mart_price_trends
)
SELECT model, column_name, test_name, trade_year, commodity_name, country_name, trade_flow_label, value_usd
FROM mart_rows
JOIN declared_tests USING (model)
WHERE CASE WHEN test_name = 'accepted_values' THEN trade_flow_code NOT IN ('E', 'I', 'R')
           WHEN column_name = 'trade_year' THEN trade_year IS NULL
           WHEN column_name = 'trade_flow_code' THEN trade_flow_code IS NULL
           WHEN column_name = 'country_name' THEN country_name IS NULL
           WHEN column_name = 'commodity_name' THEN commodity_name IS NULL
           ELSE value_usd IS NULL END
