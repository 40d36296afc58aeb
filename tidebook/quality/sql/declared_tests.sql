SELECT *
FROM (VALUES ('mart_trade_combined', 'trade_year', 'not_null'),
             ('mart_trade_combined', 'trade_flow_code', 'not_null'),
             ('mart_trade_combined', 'trade_flow_code', 'accepted_values'),
             ('mart_trade_combined', 'value_usd', 'not_null'),
             ('mart_top_exporters', 'country_name', 'not_null'),
             ('mart_top_exporters', 'total_export_value_usd', 'not_null'),
             ('mart_price_trends', 'trade_year', 'not_null'),
             ('mart_price_trends', 'commodity_name', 'not_null')) AS tests (model, column_name, test_name)
