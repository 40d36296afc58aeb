SELECT trade_year, trade_flow_code, count(*) AS row_count, sum(value_usd) AS total_value_usd
FROM released_values
GROUP BY ALL
