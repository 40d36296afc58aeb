SELECT * FROM released_values
