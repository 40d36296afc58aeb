SELECT country_name, commodity_name, sum(quantity_tonnes) AS export_tonnes
FROM trusted_exports
WHERE country_name IS NOT NULL AND commodity_name IS NOT NULL AND quantity_tonnes IS NOT NULL
GROUP BY country_name, commodity_name
QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY round(export_tonnes, 2) DESC, commodity_name) = 1
