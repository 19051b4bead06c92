SELECT id, name_eng, time, grade, plant, snapshot_hour
FROM curated_rows
WHERE kind = 'air'
