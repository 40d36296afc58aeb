SELECT country_name, country_iso3, commodity_name, isscaap_group, trade_year,
       CAST(decade AS DOUBLE) AS decade,
       sum(value_usd) AS total_export_value_usd,
       sum(quantity_tonnes) AS total_export_tonnes,
       avg(unit_price_usd_per_tonne) AS avg_unit_price_usd_per_tonne,
       count(*) AS record_count
FROM trusted_exports
WHERE country_name IS NOT NULL AND commodity_name IS NOT NULL
GROUP BY ALL
