WITH compared AS (
    SELECT *, value != lag(value) OVER (
        PARTITION BY kind, plant, name_eng, time ORDER BY snapshot_hour, row_pos
    ) AS changed
    FROM sensor_rows
)
SELECT
    kind,
    plant,
    name_eng,
    time,
    first(value ORDER BY snapshot_hour, row_pos) AS original_value,
    last(value ORDER BY snapshot_hour, row_pos) AS final_value,
    count(*) AS row_count,
    count(*) FILTER (changed) AS change_count,
    max(snapshot_hour) FILTER (changed) AS changed_at
FROM compared
GROUP BY kind, plant, name_eng, time
HAVING change_count > 0
