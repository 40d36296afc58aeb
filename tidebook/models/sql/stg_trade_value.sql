SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       status AS data_quality_flag,
       amount AS value_usd_thousands,
       1000 * amount AS value_usd,
       CASE status WHEN 'A' THEN 'Official' WHEN 'E' THEN 'Estimated' ELSE 'Other' END AS data_quality_label
FROM judged_figures
WHERE dataset = 'value' AND outcome = 'kept'
