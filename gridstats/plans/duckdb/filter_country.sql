SELECT * FROM grid_readings WHERE country = 'Valtoria'
