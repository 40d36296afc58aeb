SELECT commodity_name, isscaap_group, trade_flow_label, count(*) AS step_count,
       CASE WHEN stddev_samp(ln(previous_year_ratio)) < 1e-9 THEN 0 ELSE stddev_samp(ln(previous_year_ratio)) END
           AS volatility,
       min(previous_year_ratio) AS min_step, max(previous_year_ratio) AS max_step
FROM price_year_on_year
WHERE previous_year_ratio IS NOT NULL
GROUP BY ALL
HAVING step_count >= 2
