WITH commodities AS (
    SELECT commodity_fao_code, sum(value_usd) AS usd
    FROM trusted_exports WHERE commodity_fao_code IS NOT NULL GROUP BY ALL
)
SELECT commodity_fao_code, usd AS export_value_usd, row_number() OVER ranking AS place,
       sum(usd) OVER ranking / sum(usd) OVER () AS cumulative_share,
       (sum(usd) OVER ranking - usd) / sum(usd) OVER () < 0.8 AS is_core
FROM commodities
WINDOW ranking AS (ORDER BY round(usd, 2) DESC, commodity_fao_code)
