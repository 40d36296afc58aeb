SELECT country_un_code, commodity_fao_code, trade_year, decade, sum(value_usd) AS usd
FROM trusted_exports
WHERE country_un_code IS NOT NULL AND commodity_fao_code IS NOT NULL AND trade_year IS NOT NULL
GROUP BY ALL
