SELECT DISTINCT plant, name_eng, time, value FROM sensor_rows WHERE kind = 'weather'
