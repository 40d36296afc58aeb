-- reads merge_revisions in place of raw_figures
SELECT * FROM mart_price_trends
