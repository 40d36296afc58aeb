SELECT country_un_code, trade_year,
       count(*) FILTER (value_rows > 0 AND quantity_rows > 0) AS both_keys,
       count(*) FILTER (quantity_rows = 0) AS value_only_keys,
       count(*) FILTER (value_rows = 0) AS quantity_only_keys,
       coalesce(sum(value_usd) FILTER (quantity_rows = 0), 0) AS unpriced_value_usd,
       coalesce(sum(tonnes) FILTER (value_rows = 0), 0) AS lost_tonnes
FROM sides_per_key
GROUP BY ALL
