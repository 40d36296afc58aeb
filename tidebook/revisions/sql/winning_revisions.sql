SELECT *
FROM usable_revisions
QUALIFY row_number() OVER (
    PARTITION BY dataset, trade_flow_code, country_un_code, commodity_fao_code, period
    ORDER BY issued_at DESC, revision_id DESC
) = 1
