SELECT *, (SELECT min(continent_group) FROM ref_country WHERE un_code = country_un_code) AS continent
FROM trusted_trade
