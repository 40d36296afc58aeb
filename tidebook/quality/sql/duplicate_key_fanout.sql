SELECT * EXCLUDE (tonnes),
       value_rows * greatest(quantity_rows, 1) AS joined_rows,
       value_usd * greatest(quantity_rows - 1, 0) AS extra_value_usd
FROM sides_per_key
WHERE value_rows > 1 OR quantity_rows > 1
