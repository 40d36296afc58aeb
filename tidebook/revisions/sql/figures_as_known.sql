-- The raw figures as they stood at the start of each reporting day.
WITH days AS (
    SELECT unnest([DATE '2025-02-01', DATE '2025-03-01', DATE '2025-04-01']) AS known_on
), in_force AS (
    SELECT *
    FROM usable_revisions
    JOIN days ON epoch_us(received_at) < epoch_us(known_on)
    QUALIFY row_number() OVER (
        PARTITION BY known_on, dataset, trade_flow_code, country_un_code, commodity_fao_code, period
        ORDER BY issued_at DESC, revision_id DESC
    ) = 1
)
SELECT *
FROM (SELECT *, unnest((SELECT list(known_on) FROM days)) AS known_on FROM raw_figures)
ANTI JOIN in_force USING (known_on, dataset, trade_flow_code, country_un_code, commodity_fao_code, period)
UNION ALL BY NAME
SELECT * FROM in_force WHERE change_kind = 'set'
