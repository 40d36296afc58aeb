WITH dollars AS (
  SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year, sum(value_usd) AS value_usd
  FROM stg_trade_value WHERE data_quality_flag IN ('A', 'E') GROUP BY ALL
), tonnes AS (
  SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year, sum(quantity_tonnes) AS quantity_tonnes
  FROM stg_trade_quantity GROUP BY ALL
), countries AS (
  SELECT DISTINCT ON (un_code)
    un_code AS country_un_code, name_en AS country_name, iso3_code AS country_iso3, continent_group AS continent
  FROM ref_country ORDER BY name_en NULLS LAST, iso3_code NULLS LAST, continent_group NULLS LAST
), commodities AS (
  SELECT DISTINCT ON (fao_code) fao_code AS commodity_fao_code, commodity_name_en AS commodity_name, isscaap_group
  FROM ref_commodity ORDER BY commodity_name_en NULLS LAST, isscaap_group NULLS LAST
)
SELECT * FROM dollars
LEFT JOIN tonnes USING (trade_flow_code, country_un_code, commodity_fao_code, trade_year)
LEFT JOIN countries USING (country_un_code)
LEFT JOIN commodities USING (commodity_fao_code)
