SELECT coalesce(sum(value_usd) FILTER (country_name IN ('Kelvarra', 'Tusmenia')), 0) AS countries_value_usd,
       coalesce(sum(value_usd), 0) AS world_value_usd,
       countries_value_usd / nullif(world_value_usd, 0) AS value_share
FROM trusted_exports
WHERE trade_year >= 2000 AND lower(commodity_name) LIKE '%salmon%'
