SELECT temperature FROM washing_readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
