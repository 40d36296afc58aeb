SELECT cells[list_position(header, 'UN_Code')] AS un_code,
       cells[list_position(header, 'Name_En')] AS name_en,
       cells[list_position(header, 'ISO2_Code')] AS iso2_code,
       cells[list_position(header, 'ISO3_Code')] AS iso3_code,
       cells[list_position(header, 'Continent_Group')] AS continent_group
FROM loadable_records
WHERE table_name = 'ref_country'
