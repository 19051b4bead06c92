SELECT id, type, name_eng, time, value, plant, snapshot_hour
FROM curated_rows
WHERE kind = 'weather'
