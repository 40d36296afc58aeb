WITH valued AS (
    SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
           count(*) AS n, sum(value_usd) AS total
    FROM stg_trade_value GROUP BY ALL
), weighed AS (
    SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
           count(*) AS n, sum(quantity_tonnes) AS total
    FROM stg_trade_quantity GROUP BY ALL
)
SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       coalesce(valued.n, 0) AS value_rows, coalesce(weighed.n, 0) AS quantity_rows,
       coalesce(valued.total, 0) AS value_usd, coalesce(weighed.total, 0) AS tonnes
FROM valued
FULL JOIN weighed USING (trade_flow_code, country_un_code, commodity_fao_code, trade_year)
WHERE trade_flow_code IS NOT NULL AND country_un_code IS NOT NULL
  AND commodity_fao_code IS NOT NULL AND trade_year IS NOT NULL
