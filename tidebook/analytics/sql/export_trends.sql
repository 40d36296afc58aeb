SELECT country_un_code, commodity_fao_code, count(*) AS year_count,
       min(trade_year) AS first_year, max(trade_year) AS last_year,
       exp(regr_slope(ln(usd), trade_year)) AS yearly_factor,
       exp(regr_intercept(ln(usd), trade_year) + regr_slope(ln(usd), trade_year) * max(trade_year)) AS fitted_last_usd
FROM export_lines
GROUP BY ALL
HAVING year_count >= 5
