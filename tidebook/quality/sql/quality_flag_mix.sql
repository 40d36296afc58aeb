SELECT country_un_code, trade_year,
       count(*) FILTER (data_quality_label = 'Official') AS official_rows,
       count(*) FILTER (data_quality_label = 'Estimated') AS estimated_rows,
       count(*) FILTER (data_quality_label = 'Other') AS other_rows,
       sum(value_usd) AS total_value_usd,
       coalesce(sum(value_usd) FILTER (data_quality_label = 'Estimated'), 0) / sum(value_usd) AS estimated_share,
       coalesce(sum(value_usd) FILTER (data_quality_label = 'Other'), 0) / sum(value_usd) AS other_share
FROM stg_trade_value
GROUP BY ALL
