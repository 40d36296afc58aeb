SELECT commodity_name,
       CAST(row_number() OVER (ORDER BY round(sum(value_usd), 2) DESC, commodity_name) AS INTEGER) AS place,
       sum(value_usd) AS export_value_usd
FROM trusted_exports
WHERE trade_year = 2023 AND commodity_name IS NOT NULL
GROUP BY commodity_name
QUALIFY place <= 10
