SELECT id, name_eng, time, value, plant_num, component, measure, plant, snapshot_hour
FROM curated_rows
WHERE kind = 'pwr'
