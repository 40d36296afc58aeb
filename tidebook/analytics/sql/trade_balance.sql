SELECT country_name, trade_year,
       coalesce(sum(value_usd) FILTER (trade_flow_code = 'E'), 0) AS export_usd,
       coalesce(sum(value_usd) FILTER (trade_flow_code = 'R'), 0) AS reexport_usd,
       coalesce(sum(value_usd) FILTER (trade_flow_code = 'I'), 0) AS import_usd,
       export_usd + reexport_usd - import_usd AS balance_usd
FROM trusted_trade
WHERE trade_flow_code IN ('E', 'I', 'R') AND country_name IS NOT NULL AND trade_year IS NOT NULL
GROUP BY country_name, trade_year
