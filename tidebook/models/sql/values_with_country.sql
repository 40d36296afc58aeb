SELECT figures.*, name_en AS country_name, iso3_code AS country_iso3
FROM stg_trade_value AS figures
LEFT JOIN ref_country ON un_code = country_un_code
