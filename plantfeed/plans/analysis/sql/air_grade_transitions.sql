WITH hourly AS (
    SELECT plant, name_eng, hour, last(grade ORDER BY time, snapshot_hour, row_pos) AS grade
    FROM sensor_rows
    WHERE kind = 'air'
    GROUP BY ALL
)
SELECT
    plant,
    a.grade AS from_grade,
    b.grade AS to_grade,
    count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY plant, a.grade) AS probability
FROM hourly AS a JOIN hourly AS b USING (plant, name_eng)
WHERE b.hour = a.hour + INTERVAL 1 HOUR
GROUP BY plant, a.grade, b.grade
