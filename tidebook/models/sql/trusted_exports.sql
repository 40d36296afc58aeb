SELECT * FROM trusted_trade WHERE trade_flow_code = 'E'
