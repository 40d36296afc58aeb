SELECT figures.*,
       name_en AS country_name,
       iso3_code AS country_iso3,
       coalesce(MAP {'E': 'Export', 'I': 'Import', 'R': 'Reexport'}[trade_flow_code], trade_flow_code)
           AS trade_flow_label,
       commodity_name_en AS commodity_name,
       isscaap_group
FROM values_with_quantity AS figures
LEFT JOIN ref_country ON un_code = country_un_code
LEFT JOIN ref_commodity ON fao_code = commodity_fao_code
