SELECT source_table, table_name, file_id, coalesce(fields, []) AS header,
       CASE source_table
           WHEN 'country_files' THEN len(header) > 0
           WHEN 'commodity_files' THEN len(header) >= 3
           ELSE list_has_all(header, ['TRADE_FLOW.ALPHA_CODE', 'COUNTRY_REPORTER.UN_CODE', 'COMMODITY.FAO_CODE',
                                      'MEASURE', 'PERIOD', 'STATUS', 'VALUE'])
       END AS accepted
FROM release_files
LEFT JOIN (SELECT * FROM release_records WHERE record_no = 1) USING (source_table, file_id)
