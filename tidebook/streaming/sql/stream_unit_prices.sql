SELECT valued.revision_id AS value_revision_id, weighed.revision_id AS quantity_revision_id,
       trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       1000 * valued.amount / weighed.amount AS unit_price_usd_per_tonne
FROM staged_revisions AS valued
JOIN staged_revisions AS weighed USING (trade_flow_code, country_un_code, commodity_fao_code, trade_year)
WHERE valued.dataset = 'value' AND weighed.dataset = 'quantity'
  AND weighed.issued_at BETWEEN valued.issued_at - INTERVAL 1 HOUR AND valued.issued_at + INTERVAL 1 HOUR
