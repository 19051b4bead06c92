SELECT id, name_eng, time, value, location, plant, snapshot_hour
FROM curated_rows
WHERE kind = 'radiorate'
