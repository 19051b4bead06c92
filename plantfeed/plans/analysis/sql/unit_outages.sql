WITH numbered AS (
    SELECT *, count(*) FILTER (output > 0) OVER (PARTITION BY plant, plant_num ORDER BY time) AS run
    FROM unit_outputs
)
SELECT
    plant,
    plant_num,
    min(time) AS start_time,
    max(time) AS end_time,
    count(*) AS time_count,
    first(previous_output ORDER BY time) AS output_before,
    last(next_time ORDER BY time) AS restart_time
FROM numbered
WHERE output <= 0
GROUP BY plant, plant_num, run
