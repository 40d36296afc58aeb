-- Every record of the release as a list of unquoted fields. Record 1 of a file is its header.
WITH texts AS (
    SELECT source_table, file_id,
           [line FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
                 IF trim(line, ' ' || chr(9)) <> ''] AS lines
    FROM release_files
), numbered AS (
    SELECT source_table, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM texts
)
SELECT source_table, file_id, record_no,
       [CASE WHEN field LIKE ',"%' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
        FOR field IN regexp_extract_all(',' || line, ',(?:"[^"]*"|[^",])*')] AS fields
FROM numbered
