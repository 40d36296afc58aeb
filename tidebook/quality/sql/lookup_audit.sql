WITH used AS (
    SELECT 'country' AS lookup_name, country_un_code AS code, count(*) AS fact_rows, sum(value_usd) AS value_usd
    FROM stg_trade_value GROUP BY country_un_code
    UNION ALL
    SELECT 'commodity', commodity_fao_code, count(*), sum(value_usd) FROM stg_trade_value GROUP BY commodity_fao_code
), listed AS (
    SELECT 'country' AS lookup_name, un_code AS code, name_en AS entry_name FROM ref_country
    UNION ALL
    SELECT 'commodity', fao_code, commodity_name_en FROM ref_commodity
)
SELECT lookup_name, code,
       CASE count(listed.code) WHEN 0 THEN 'missing' WHEN 1 THEN 'unnamed' ELSE 'repeated' END AS problem,
       count(listed.code) AS lookup_rows, fact_rows, value_usd
FROM used
LEFT JOIN listed USING (lookup_name, code)
GROUP BY ALL
HAVING count(listed.code) <> 1 OR count(entry_name) = 0
