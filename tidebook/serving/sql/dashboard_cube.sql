SELECT trade_flow_code,
       grouping(continent) = 0 AS by_continent, grouping(isscaap_group) = 0 AS by_group,
       grouping(trade_year) = 0 AS by_year,
       continent, isscaap_group, trade_year,
       sum(value_usd) AS total_value_usd, sum(quantity_tonnes) AS total_tonnes,
       count(DISTINCT commodity_fao_code) AS commodity_count
FROM trade_with_continent
WHERE trade_flow_code IN ('E', 'I', 'R')
GROUP BY trade_flow_code, CUBE (continent, isscaap_group, trade_year)
