SELECT source_table, file_id, accepted, CAST(len(header) AS INTEGER) AS header_fields,
       count(*) FILTER (len(fields) > len(header)) AS long_records,
       count(*) FILTER (len(fields) < len(header)) AS short_records,
       count(*) FILTER (len(fields) = len(header) AND record_no > 1) AS full_records
FROM release_headers
LEFT JOIN release_records USING (source_table, file_id)
GROUP BY ALL
