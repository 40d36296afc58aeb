SELECT trade_year, sum(value_usd) AS total_value_usd, sum(quantity_tonnes) AS total_tonnes,
       sum(value_usd) / sum(quantity_tonnes) AS price_usd_per_tonne
FROM trusted_trade
WHERE trade_year >= 2000 AND quantity_tonnes > 0 AND lower(commodity_name) LIKE '%salmon%'
GROUP BY trade_year
