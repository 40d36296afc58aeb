SELECT commodity_fao_code, trade_year,
       coalesce(sum(value_usd) FILTER (trade_flow_code <> 'I'), 0) AS shipped_usd,
       coalesce(sum(value_usd) FILTER (trade_flow_code = 'I'), 0) AS imported_usd,
       count(DISTINCT country_un_code) FILTER (trade_flow_code <> 'I') AS shippers,
       count(DISTINCT country_un_code) FILTER (trade_flow_code = 'I') AS importers,
       imported_usd / nullif(shipped_usd, 0) AS import_ratio
FROM trusted_trade
WHERE trade_flow_code IN ('E', 'I', 'R') AND commodity_fao_code IS NOT NULL AND trade_year IS NOT NULL
GROUP BY commodity_fao_code, trade_year
