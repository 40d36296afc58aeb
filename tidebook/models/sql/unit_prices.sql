SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       value_usd, quantity_tonnes, unit_price_usd_per_tonne
FROM values_with_quantity
WHERE quantity_tonnes IS NOT NULL
