SELECT 'value' AS dataset, * FROM raw_trade_value
UNION ALL
SELECT 'quantity' AS dataset, * FROM raw_trade_quantity
