SELECT trade_year, commodity_name, isscaap_group, trade_flow_label,
       sum(value_usd) / sum(quantity_tonnes) AS global_avg_price_usd_per_tonne,
       sum(value_usd) AS global_total_value_usd,
       sum(quantity_tonnes) AS global_total_tonnes,
       count(DISTINCT country_un_code) AS reporting_country_count
FROM trusted_trade
WHERE commodity_name IS NOT NULL AND quantity_tonnes IS NOT NULL
GROUP BY ALL
