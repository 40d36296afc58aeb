-- Every raw figure with its numbers, where they can be read, and what staging does with it.
SELECT *,
       CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(value AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(period, ' *[+-]?[0-9]+ *') THEN try_cast(period AS BIGINT) END AS trade_year,
       CASE WHEN status IS NULL THEN 'null_status'
            WHEN status = 'N' THEN 'not_significant'
            WHEN value IS NULL THEN 'null_value'
            WHEN amount IS NULL OR NOT isfinite(amount) THEN 'unreadable_value'
            WHEN amount <= 0 THEN 'not_positive'
            WHEN period IS NOT NULL AND trade_year IS NULL THEN 'unreadable_period'
            ELSE 'kept' END AS outcome
FROM raw_figures
