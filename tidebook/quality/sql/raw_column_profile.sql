WITH cells AS (
    SELECT 'raw_trade_value' AS table_name, *
    FROM raw_trade_value UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_trade_quantity', *
    FROM raw_trade_quantity UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ref_commodity', * FROM ref_commodity UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ref_country', * FROM ref_country UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS alike FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       CAST(max(length(cell)) AS INTEGER) AS max_length,
       first(cell ORDER BY alike DESC, cell) AS top_value,
       max(alike) AS top_count
FROM counted
GROUP BY ALL
