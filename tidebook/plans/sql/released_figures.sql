SELECT replace(table_name, 'raw_trade_', '') AS dataset,
       cells[list_position(header, 'TRADE_FLOW.ALPHA_CODE')] AS trade_flow_code,
       cells[list_position(header, 'COUNTRY_REPORTER.UN_CODE')] AS country_un_code,
       cells[list_position(header, 'COMMODITY.FAO_CODE')] AS commodity_fao_code,
       cells[list_position(header, 'MEASURE')] AS measure,
       cells[list_position(header, 'PERIOD')] AS period,
       cells[list_position(header, 'STATUS')] AS status,
       cells[list_position(header, 'VALUE')] AS value
FROM loadable_records
WHERE table_name IN ('raw_trade_value', 'raw_trade_quantity')
