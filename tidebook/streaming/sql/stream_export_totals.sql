-- reads merge_revisions in place of raw_figures
SELECT country_un_code, trade_year, count(*) AS row_count, sum(value_usd) AS export_value_usd
FROM stg_trade_value
WHERE trade_flow_code = 'E' AND data_quality_flag IN ('A', 'E')
GROUP BY ALL
