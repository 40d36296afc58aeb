SELECT revision_id, dataset, trade_flow_code, country_un_code, commodity_fao_code, period, change_kind, status, value,
       CAST(row_number() OVER figure AS INTEGER) AS version_no,
       issued_at AS valid_from,
       lead(issued_at) OVER figure AS valid_to,
       lead(revision_id) OVER figure IS NULL AND change_kind = 'set' AS is_current
FROM usable_revisions
WINDOW figure AS (
    PARTITION BY dataset, trade_flow_code, country_un_code, commodity_fao_code, period ORDER BY issued_at, revision_id
)
