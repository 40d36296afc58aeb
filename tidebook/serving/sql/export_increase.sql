WITH changes AS (
    SELECT country_name,
           sum(value_usd) FILTER (trade_year = 2010) AS start_value_usd,
           sum(value_usd) FILTER (trade_year = 2022) AS end_value_usd,
           end_value_usd - start_value_usd AS increase_usd
    FROM trusted_exports
    WHERE country_name IS NOT NULL AND lower(commodity_name) LIKE '%tuna%'
    GROUP BY country_name
)
SELECT *, CAST(row_number() OVER (ORDER BY round(increase_usd, 2) DESC, country_name) AS INTEGER) AS place
FROM changes
WHERE increase_usd IS NOT NULL
QUALIFY place <= 100
