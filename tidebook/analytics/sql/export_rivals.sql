WITH mixes AS (
    SELECT decade, country_un_code, commodity_fao_code,
           sum(usd) / sum(sum(usd)) OVER (PARTITION BY decade, country_un_code) AS portion
    FROM export_lines
    GROUP BY decade, country_un_code, commodity_fao_code
)
SELECT decade, a.country_un_code AS country_a, b.country_un_code AS country_b,
       count(*) AS shared_commodities, sum(least(a.portion, b.portion)) AS overlap
FROM mixes AS a
JOIN mixes AS b USING (decade, commodity_fao_code)
WHERE a.country_un_code < b.country_un_code
GROUP BY ALL
