SELECT table_name,
       count(*) FILTER (accepted) AS files_loaded,
       count(*) FILTER (NOT accepted) AS files_refused,
       CAST(coalesce(sum(long_records) FILTER (accepted), 0) AS BIGINT) AS records_skipped,
       row_count AS rows_before,
       CAST(coalesce(sum(short_records + full_records) FILTER (accepted), 0) AS BIGINT) AS rows_loaded
FROM ingest_file_report
JOIN release_files USING (source_table, file_id)
RIGHT JOIN raw_row_counts USING (table_name)
GROUP BY table_name, row_count
