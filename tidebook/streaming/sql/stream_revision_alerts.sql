SELECT revision_id, trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       max(value_usd) AS loaded_value_usd,
       max(1000 * amount) AS revised_value_usd,
       max(1000 * amount) / max(value_usd) AS value_ratio
FROM staged_revisions
JOIN stg_trade_value USING (trade_flow_code, country_un_code, commodity_fao_code, trade_year)
WHERE dataset = 'value'
GROUP BY ALL
HAVING revised_value_usd >= 2 * loaded_value_usd OR revised_value_usd <= loaded_value_usd / 2
