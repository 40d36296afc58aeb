SELECT continent,
       CAST(row_number() OVER (ORDER BY round(sum(value_usd), 2) DESC, continent) AS INTEGER) AS place,
       sum(value_usd) AS import_value_usd
FROM trade_with_continent
WHERE trade_flow_code = 'I' AND trade_year = 2020 AND continent IS NOT NULL
GROUP BY continent
