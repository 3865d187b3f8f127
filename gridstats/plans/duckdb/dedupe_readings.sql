SELECT DISTINCT * FROM grid_readings
