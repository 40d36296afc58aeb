WITH measured AS (
    SELECT 'stg_trade_value' AS model, trade_year, value_usd AS usd, NULL AS tonnes FROM stg_trade_value
    UNION ALL SELECT 'stg_trade_quantity', trade_year, NULL, quantity_tonnes FROM stg_trade_quantity
    UNION ALL SELECT 'mart_trade_combined', trade_year, value_usd, quantity_tonnes FROM mart_trade_combined
    UNION ALL SELECT 'mart_top_exporters', trade_year, total_export_value_usd, total_export_tonnes
              FROM mart_top_exporters
    UNION ALL SELECT 'mart_price_trends', trade_year, global_total_value_usd, global_total_tonnes FROM mart_price_trends
)
SELECT model, layer, materialization, count(measured.model) AS row_count,
       min(trade_year) AS first_year, max(trade_year) AS last_year,
       sum(usd) AS total_value_usd, sum(tonnes) AS total_tonnes
FROM (VALUES ('stg_trade_value', 'staging', 'view'), ('stg_trade_quantity', 'staging', 'view'),
             ('mart_trade_combined', 'marts', 'table'), ('mart_top_exporters', 'marts', 'table'),
             ('mart_price_trends', 'marts', 'table')) AS models (model, layer, materialization)
LEFT JOIN measured USING (model)
GROUP BY ALL
