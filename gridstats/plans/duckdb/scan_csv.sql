SELECT * FROM grid_readings
