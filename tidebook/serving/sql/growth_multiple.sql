SELECT country_name,
       sum(value_usd) FILTER (trade_year = 1990) AS start_value_usd,
       sum(value_usd) FILTER (trade_year = 2023) AS end_value_usd,
       end_value_usd / start_value_usd AS growth_multiple
FROM trusted_exports
WHERE country_name IS NOT NULL AND trade_year IN (1990, 2023)
GROUP BY country_name
