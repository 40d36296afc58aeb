WITH exporters AS (
    SELECT commodity_name, trade_year, country_name, sum(value_usd) AS usd
    FROM trusted_exports
    WHERE country_name IS NOT NULL AND commodity_name IS NOT NULL AND trade_year IS NOT NULL
    GROUP BY ALL
)
SELECT commodity_name, trade_year, count(*) AS exporter_count, sum(usd) AS export_value_usd,
       sum(usd * usd) / pow(sum(usd), 2) AS hhi, list_sum(max(usd, 3)) / sum(usd) AS top3_share
FROM exporters
GROUP BY ALL
