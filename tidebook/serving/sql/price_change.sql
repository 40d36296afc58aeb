SELECT sum(value_usd) FILTER (trade_year = 2010) / sum(quantity_tonnes) FILTER (trade_year = 2010) AS start_price,
       sum(value_usd) FILTER (trade_year = 2022) / sum(quantity_tonnes) FILTER (trade_year = 2022) AS end_price,
       100 * (end_price - start_price) / start_price AS change_percent
FROM trusted_trade
WHERE quantity_tonnes > 0 AND lower(commodity_name) LIKE '%shrimp%'
