SELECT id, name_eng, time, value, type, plant, snapshot_hour
FROM curated_rows
WHERE kind = 'wastewater'
