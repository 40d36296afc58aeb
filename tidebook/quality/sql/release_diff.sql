WITH figures AS (
    SELECT *, false AS is_new FROM stg_trade_value UNION ALL SELECT *, true FROM released_values
)
SELECT trade_flow_code, country_un_code, commodity_fao_code, trade_year,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS difference,
       count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows,
       sum(value_usd) FILTER (NOT is_new) AS old_value_usd,
       sum(value_usd) FILTER (is_new) AS new_value_usd
FROM figures
GROUP BY ALL
HAVING list_sort(list({'flag': data_quality_flag, 'amount': value_usd_thousands}) FILTER (NOT is_new))
       IS DISTINCT FROM list_sort(list({'flag': data_quality_flag, 'amount': value_usd_thousands}) FILTER (is_new))
