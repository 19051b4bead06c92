WITH intervals AS (
    SELECT
        previous_time::DATE AS day,
        plant,
        plant_num,
        date_diff('second', previous_time, time) / 3600 AS span,
        (greatest(previous_output, 0) + greatest(output, 0)) / 2 * span AS energy
    FROM unit_outputs
    WHERE span <= 3
)
SELECT day, plant, plant_num, 'unit' AS level, sum(energy) AS energy_mwh, sum(span) AS covered_hours
FROM intervals GROUP BY ALL
UNION ALL SELECT day, plant, '*', 'plant', sum(energy), sum(span) FROM intervals GROUP BY ALL
UNION ALL SELECT day, '*', '*', 'fleet', sum(energy), sum(span) FROM intervals GROUP BY ALL
