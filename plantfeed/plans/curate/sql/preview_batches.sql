SELECT
    kind, snapshot_hour, id, plant, name_eng, time, value, grade,
    count(*) OVER (PARTITION BY kind, snapshot_hour) AS batch_rows
FROM curated_rows
QUALIFY id < 20
