SELECT commodity_name, decade, country_name,
       CAST(row_number() OVER (market ORDER BY round(sum(value_usd), 2) DESC, country_name) AS INTEGER) AS place,
       sum(value_usd) AS export_value_usd,
       sum(value_usd) / sum(sum(value_usd)) OVER market AS market_share
FROM trusted_exports
WHERE country_name IS NOT NULL AND commodity_name IS NOT NULL AND trade_year IS NOT NULL
GROUP BY commodity_name, decade, country_name
WINDOW market AS (PARTITION BY commodity_name, decade)
QUALIFY place <= 5
