SELECT *
FROM raw_figures
ANTI JOIN winning_revisions USING (dataset, trade_flow_code, country_un_code, commodity_fao_code, period)
UNION ALL BY NAME
SELECT dataset, trade_flow_code, country_un_code, commodity_fao_code, measure, period, status, value
FROM winning_revisions
WHERE change_kind = 'set'
