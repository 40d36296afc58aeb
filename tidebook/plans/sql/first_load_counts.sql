-- reads released_figures in place of raw_figures
-- reads ingest_ref_commodity in place of ref_commodity
-- reads ingest_ref_country in place of ref_country
SELECT * FROM raw_row_counts
