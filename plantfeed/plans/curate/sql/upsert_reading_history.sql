SELECT
    plant,
    name_eng,
    time,
    last(value ORDER BY snapshot_hour, row_pos) AS value,
    last(label ORDER BY snapshot_hour, row_pos) AS label,
    min(snapshot_hour) AS first_snapshot_hour,
    max(snapshot_hour) AS last_snapshot_hour
FROM sensor_rows
WHERE kind = 'radiorate'
GROUP BY plant, name_eng, time
