SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       status AS data_quality_flag,
       amount AS quantity_tonnes
FROM judged_figures
WHERE dataset = 'quantity' AND outcome = 'kept'
