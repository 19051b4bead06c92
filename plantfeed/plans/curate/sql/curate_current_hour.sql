SELECT kind, snapshot_hour, id, plant, name_eng, time, value, grade
FROM curated_rows
WHERE snapshot_hour = (SELECT max(snapshot_hour) FROM raw_rows)
