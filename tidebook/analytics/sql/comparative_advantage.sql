SELECT trade_year, country_un_code, commodity_fao_code, usd AS export_value_usd,
       usd / sum(usd) OVER (PARTITION BY trade_year, country_un_code) AS country_share,
       sum(usd) OVER (PARTITION BY trade_year, commodity_fao_code) / sum(usd) OVER (PARTITION BY trade_year)
           AS world_share,
       country_share / world_share AS advantage
FROM export_lines
