SELECT figures.*, commodity_name_en AS commodity_name, isscaap_group
FROM stg_trade_value AS figures
LEFT JOIN ref_commodity ON fao_code = commodity_fao_code
