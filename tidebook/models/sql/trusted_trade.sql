SELECT *, CAST(10 * floor(trade_year / 10) AS BIGINT) AS decade
FROM mart_trade_combined
WHERE data_quality_flag IN ('A', 'E')
