WITH entries AS (
    SELECT *
    FROM (SELECT *, false AS is_new FROM ref_commodity UNION ALL SELECT *, true FROM ingest_ref_commodity)
    WHERE fao_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_new, fao_code ORDER BY commodity_name_en NULLS LAST, isscaap_group NULLS LAST
    ) = 1
)
SELECT fao_code,
       CASE WHEN later.is_new THEN later.commodity_name_en ELSE earlier.commodity_name_en END AS commodity_name_en,
       CASE WHEN later.is_new THEN later.isscaap_group ELSE earlier.isscaap_group END AS isscaap_group,
       CASE WHEN earlier.is_new IS NULL THEN 'added'
            WHEN later.is_new IS NULL THEN 'retired'
            WHEN earlier.commodity_name_en IS NOT DISTINCT FROM later.commodity_name_en
                 AND earlier.isscaap_group IS NOT DISTINCT FROM later.isscaap_group THEN 'unchanged'
            ELSE 'changed' END AS merge_state,
       CASE WHEN merge_state = 'changed' THEN earlier.commodity_name_en END AS previous_name
FROM (SELECT * FROM entries WHERE NOT is_new) AS earlier
FULL JOIN (SELECT * FROM entries WHERE is_new) AS later USING (fao_code)
