WITH marked AS (
    SELECT *, trade_year - rank() OVER (PARTITION BY country_un_code, commodity_fao_code ORDER BY trade_year) AS spell
    FROM export_lines
), spells AS (
    SELECT country_un_code, count(*) AS spell_years,
           max(trade_year) < (SELECT max(trade_year) FROM export_lines) AS has_ended
    FROM marked
    GROUP BY country_un_code, commodity_fao_code, spell
    HAVING min(trade_year) > (SELECT min(trade_year) FROM export_lines)
), lengths AS (
    SELECT country_un_code, spell_years,
           (SELECT count(*) FROM spells AS other
            WHERE other.country_un_code = spells.country_un_code
              AND other.spell_years >= spells.spell_years) AS at_risk,
           count(*) FILTER (has_ended) AS ended
    FROM spells
    GROUP BY country_un_code, spell_years
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY country_un_code ORDER BY spell_years) AS survival
FROM lengths
