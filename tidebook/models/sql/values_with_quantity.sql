SELECT valued.*, quantity_tonnes, value_usd / quantity_tonnes AS unit_price_usd_per_tonne
FROM stg_trade_value AS valued
LEFT JOIN stg_trade_quantity USING (trade_flow_code, country_un_code, commodity_fao_code, trade_year)
