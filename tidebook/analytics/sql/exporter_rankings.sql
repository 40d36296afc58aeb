WITH ranked AS (
    SELECT trade_year, country_name, sum(value_usd) AS export_value_usd,
           sum(value_usd) / sum(sum(value_usd)) OVER world AS world_share,
           CAST(row_number() OVER (world ORDER BY round(sum(value_usd), 2) DESC, country_name) AS INTEGER) AS place
    FROM trusted_exports
    WHERE country_name IS NOT NULL AND trade_year IS NOT NULL
    GROUP BY trade_year, country_name
    WINDOW world AS (PARTITION BY trade_year)
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.country_name = ranked.country_name AND earlier.trade_year = ranked.trade_year - 1
