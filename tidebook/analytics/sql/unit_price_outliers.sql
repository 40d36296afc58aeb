SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year, unit_price_usd_per_tonne,
       median(unit_price_usd_per_tonne) OVER peers AS median_price, count(*) OVER peers AS peer_count
FROM trusted_trade
WHERE commodity_fao_code IS NOT NULL AND trade_year IS NOT NULL AND unit_price_usd_per_tonne IS NOT NULL
WINDOW peers AS (PARTITION BY commodity_fao_code, trade_year)
QUALIFY peer_count >= 5
    AND (unit_price_usd_per_tonne > 10 * median_price OR unit_price_usd_per_tonne < median_price / 10)
