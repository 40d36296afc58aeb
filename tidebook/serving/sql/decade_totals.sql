SELECT trade_flow_label, decade, sum(value_usd) AS total_value_usd, sum(quantity_tonnes) AS total_tonnes,
       count(*) AS row_count
FROM trusted_trade
WHERE trade_flow_code IN ('E', 'I', 'R')
GROUP BY ALL
