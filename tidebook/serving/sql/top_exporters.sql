SELECT country_name,
       CAST(row_number() OVER (ORDER BY round(sum(value_usd), 2) DESC, country_name) AS INTEGER) AS place,
       sum(value_usd) AS export_value_usd
FROM trusted_exports
WHERE trade_year = 2022 AND country_name IS NOT NULL AND lower(commodity_name) LIKE '%shrimp%'
GROUP BY country_name
QUALIFY place <= 5
