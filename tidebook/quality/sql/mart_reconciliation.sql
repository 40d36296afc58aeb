SELECT trade_year, staged_usd,
       (SELECT sum(value_usd) FROM mart_trade_combined AS m
        WHERE m.trade_year IS NOT DISTINCT FROM staged.trade_year AND trade_flow_code = 'E') AS combined_usd,
       (SELECT coalesce(sum(value_usd), 0) FROM trusted_exports AS m
        WHERE m.trade_year IS NOT DISTINCT FROM staged.trade_year) AS trusted_usd,
       (SELECT coalesce(sum(total_export_value_usd), 0) FROM mart_top_exporters AS m
        WHERE m.trade_year IS NOT DISTINCT FROM staged.trade_year) AS exporters_usd,
       (SELECT coalesce(sum(global_total_value_usd), 0) FROM mart_price_trends AS m
        WHERE m.trade_year IS NOT DISTINCT FROM staged.trade_year AND trade_flow_label = 'Export') AS priced_usd
FROM (
    SELECT trade_year, sum(value_usd) AS staged_usd FROM stg_trade_value WHERE trade_flow_code = 'E' GROUP BY ALL
) AS staged
