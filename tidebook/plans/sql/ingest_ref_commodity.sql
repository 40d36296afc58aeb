SELECT cells[coalesce(list_position([h LIKE '%Code%' OR h LIKE '%code%' FOR h IN header], true), 1)] AS fao_code,
       cells[coalesce(list_position([h ILIKE '%name%' FOR h IN header], true), 2)] AS commodity_name_en,
       cells[coalesce(list_position([h LIKE '%ISSCAAP%' OR h LIKE '%Group%' FOR h IN header], true), 3)]
           AS isscaap_group
FROM loadable_records
WHERE table_name = 'ref_commodity'
