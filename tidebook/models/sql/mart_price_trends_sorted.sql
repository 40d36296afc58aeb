SELECT *,
       row_number() OVER (
           ORDER BY trade_year NULLS FIRST, commodity_name, isscaap_group NULLS FIRST, trade_flow_label NULLS FIRST
       ) AS row_no
FROM mart_price_trends
