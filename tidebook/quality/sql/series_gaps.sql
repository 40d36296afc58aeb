SELECT trade_flow_code, country_un_code, commodity_fao_code,
       earlier.trade_year + 1 AS gap_start,
       min(later.trade_year) - 1 AS gap_end,
       min(later.trade_year - earlier.trade_year) - 1 AS missing_years
FROM stg_trade_value AS earlier
JOIN stg_trade_value AS later USING (trade_flow_code, country_un_code, commodity_fao_code)
WHERE later.trade_year > earlier.trade_year
GROUP BY ALL
HAVING missing_years > 0
