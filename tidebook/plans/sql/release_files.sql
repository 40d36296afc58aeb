SELECT 'value_files' AS source_table, 'raw_trade_value' AS table_name, * FROM value_files
UNION ALL SELECT 'quantity_files', 'raw_trade_quantity', * FROM quantity_files
UNION ALL SELECT 'commodity_files', 'ref_commodity', * FROM commodity_files
UNION ALL SELECT 'country_files', 'ref_country', * FROM country_files
