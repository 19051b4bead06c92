SELECT id, name_eng, time, value, location, parameter, plant, snapshot_hour
FROM curated_rows
WHERE kind = 'inoutwater'
