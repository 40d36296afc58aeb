SELECT DISTINCT *
FROM trade_revisions
WHERE trade_flow_code IS NOT NULL AND country_un_code IS NOT NULL AND commodity_fao_code IS NOT NULL
  AND period IS NOT NULL AND dataset IN ('value', 'quantity') AND change_kind IN ('set', 'withdraw')
