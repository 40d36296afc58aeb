SELECT trade_year,
       sum(value_usd) FILTER (country_name = 'Kelvarra') AS first_value_usd,
       sum(value_usd) FILTER (country_name = 'Tusmenia') AS second_value_usd
FROM trusted_exports
WHERE trade_year BETWEEN 2010 AND 2023 AND country_name IN ('Kelvarra', 'Tusmenia')
  AND lower(commodity_name) LIKE '%salmon%'
GROUP BY trade_year
