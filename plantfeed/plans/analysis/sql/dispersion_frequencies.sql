WITH hourly AS (
    SELECT
        plant,
        last(value ORDER BY time, snapshot_hour, row_pos) FILTER (label = '풍속' AND value >= 0)
            AS speed,
        last(value ORDER BY time, snapshot_hour, row_pos)
            FILTER (label = '풍향' AND value BETWEEN 0 AND 360) AS direction,
        last(grade ORDER BY time, snapshot_hour, row_pos) FILTER (graded) AS grade
    FROM typed_rows
    WHERE kind IN ('weather', 'air') AND time IS NOT NULL
    GROUP BY plant, date_trunc('hour', time)
)
SELECT
    plant,
    grade,
    floor((direction + 11.25) / 22.5)::INT % 16 AS sector,
    (speed >= 0.5)::INT + (speed >= 2)::INT + (speed >= 4)::INT + (speed >= 6)::INT
        + (speed >= 8)::INT AS speed_class,
    count(*) AS hour_count,
    count(*) / sum(count(*)) OVER (PARTITION BY plant) AS share
FROM hourly
WHERE speed IS NOT NULL AND direction IS NOT NULL AND grade IS NOT NULL
GROUP BY plant, grade, sector, speed_class
