SELECT table_name, header,
       [CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             THEN field END FOR field IN fields] AS cells
FROM release_records
JOIN release_headers USING (source_table, file_id)
WHERE accepted AND record_no > 1 AND len(fields) <= len(header)
