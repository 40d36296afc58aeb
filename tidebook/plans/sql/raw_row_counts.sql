SELECT 'raw_trade_value' AS table_name, count(*) AS row_count FROM raw_figures WHERE dataset = 'value'
UNION ALL SELECT 'raw_trade_quantity', count(*) FROM raw_figures WHERE dataset = 'quantity'
UNION ALL SELECT 'ref_commodity', count(*) FROM ref_commodity
UNION ALL SELECT 'ref_country', count(*) FROM ref_country
