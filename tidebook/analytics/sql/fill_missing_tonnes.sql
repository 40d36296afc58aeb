WITH priced AS (
    SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year, trade_year AS price_year,
           sum(value_usd) / sum(quantity_tonnes) AS price_usd_per_tonne
    FROM trusted_trade
    WHERE quantity_tonnes IS NOT NULL
    GROUP BY ALL
), unweighed AS (
    SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year, value_usd
    FROM trusted_trade
    WHERE quantity_tonnes IS NULL AND trade_flow_code IS NOT NULL AND country_un_code IS NOT NULL
      AND commodity_fao_code IS NOT NULL AND trade_year IS NOT NULL
)
SELECT u.*, price_year, price_usd_per_tonne, value_usd / price_usd_per_tonne AS estimated_tonnes
FROM unweighed AS u
ASOF LEFT JOIN priced AS p
  ON p.trade_flow_code = u.trade_flow_code AND p.country_un_code = u.country_un_code
 AND p.commodity_fao_code = u.commodity_fao_code AND p.trade_year < u.trade_year
