SELECT dataset, country_un_code, outcome, count(*) AS row_count FROM judged_figures GROUP BY ALL
