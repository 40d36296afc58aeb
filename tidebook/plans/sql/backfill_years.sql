SELECT trade_year, trade_flow_code, count(*) AS row_count, sum(value_usd) AS total_value_usd
FROM (
    SELECT * FROM stg_trade_value WHERE trade_year IS NULL OR trade_year NOT BETWEEN 2020 AND 2023
    UNION ALL
    SELECT * FROM released_values WHERE trade_year BETWEEN 2020 AND 2023
)
GROUP BY ALL
