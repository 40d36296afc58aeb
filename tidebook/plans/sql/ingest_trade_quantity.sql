SELECT * EXCLUDE (dataset) FROM released_figures WHERE dataset = 'quantity'
