WITH cells AS (
    SELECT country_name, commodity_fao_code, trade_year, sum(value_usd) AS v, sum(quantity_tonnes) AS q
    FROM trusted_exports
    WHERE country_name IS NOT NULL AND commodity_fao_code IS NOT NULL AND quantity_tonnes IS NOT NULL
    GROUP BY ALL
)
SELECT country_name,
       coalesce(sum(past.v), 0) AS start_usd,
       coalesce(sum(this.v), 0) AS end_usd,
       coalesce(sum((this.v / this.q - past.v / past.q) * this.q), 0) AS price_effect_usd,
       coalesce(sum((this.q - past.q) * past.v / past.q), 0) AS volume_effect_usd,
       coalesce(sum(this.v) FILTER (past.v IS NULL), 0) AS new_usd,
       coalesce(sum(past.v) FILTER (this.v IS NULL), 0) AS dropped_usd
FROM (SELECT * FROM cells WHERE trade_year = 2010) AS past
FULL JOIN (SELECT * FROM cells WHERE trade_year = 2022) AS this USING (country_name, commodity_fao_code)
GROUP BY ALL
