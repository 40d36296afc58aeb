WITH spellings AS (
  SELECT kind, ltrim(trim(code, ' '), '0') AS bare, min(code) AS code
  FROM (
    SELECT 'country' AS kind, un_code AS code FROM ref_country UNION SELECT 'commodity', fao_code FROM ref_commodity
  )
  GROUP BY ALL HAVING count(*) = 1
), respelled AS (
  SELECT f.*,
    translate(trim(trade_flow_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_flow,
    coalesce(country.code, country_un_code) AS new_country,
    coalesce(commodity.code, commodity_fao_code) AS new_commodity,
    regexp_replace(trim(period, ' '), '^([0-9]+)\.0$', '\1') AS new_period,
    translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_status,
    CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?')
      THEN replace(trim(value, ' '), ',', '') ELSE trim(value, ' ') END AS new_value
  FROM raw_figures f
  LEFT JOIN spellings country ON country.kind = 'country' AND country.bare = ltrim(trim(country_un_code, ' '), '0')
  LEFT JOIN spellings commodity
    ON commodity.kind = 'commodity' AND commodity.bare = ltrim(trim(commodity_fao_code, ' '), '0')
)
SELECT dataset, new_flow AS trade_flow_code, new_country AS country_un_code, new_commodity AS commodity_fao_code,
  measure, new_period AS period, new_status AS status, new_value AS value,
  (new_flow IS DISTINCT FROM trade_flow_code)::INTEGER + (new_country IS DISTINCT FROM country_un_code)::INTEGER
    + (new_commodity IS DISTINCT FROM commodity_fao_code)::INTEGER + (new_period IS DISTINCT FROM period)::INTEGER
    + (new_status IS DISTINCT FROM status)::INTEGER + (new_value IS DISTINCT FROM value)::INTEGER AS repaired_fields
FROM respelled
