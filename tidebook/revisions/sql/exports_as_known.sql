-- reads figures_as_known in place of raw_figures
SELECT known_on, trade_year, count(*) AS row_count, sum(1000 * amount) AS export_value_usd
FROM judged_figures
WHERE dataset = 'value' AND outcome = 'kept' AND trade_flow_code = 'E' AND status IN ('A', 'E')
GROUP BY ALL
