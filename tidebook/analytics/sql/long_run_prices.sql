SELECT commodity_name, trade_flow_label, sum(global_total_tonnes) AS total_tonnes,
       sum(global_total_value_usd) / sum(global_total_tonnes) AS price_usd_per_tonne
FROM mart_price_trends
GROUP BY ALL
