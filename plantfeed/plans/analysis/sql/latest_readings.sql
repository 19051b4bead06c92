SELECT
    kind, plant, name_eng, time, value, label, snapshot_hour,
    date_diff('second', time, (SELECT max(snapshot_hour) FROM raw_rows WHERE kind != 'air')) + 3600
        AS age_seconds
FROM sensor_rows
WHERE kind != 'air' AND time <= snapshot_hour + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY kind, plant, name_eng ORDER BY time DESC, snapshot_hour DESC, row_pos DESC
) = 1
