-- reads released_figures in place of raw_figures
SELECT * FROM stg_trade_value
