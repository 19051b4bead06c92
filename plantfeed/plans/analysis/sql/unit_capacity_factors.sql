WITH intervals AS (
    SELECT
        *,
        date_diff('second', previous_time, time) / 3600 AS span,
        greatest(max(output) OVER (PARTITION BY plant, plant_num), 0) AS peak_mw
    FROM unit_outputs
)
SELECT
    plant,
    plant_num,
    sum(span) AS covered_hours,
    peak_mw,
    weighted_avg((greatest(previous_output, 0) + greatest(output, 0)) / 2, span) AS mean_mw,
    weighted_avg(((previous_output > 0)::INT + (output > 0)::INT) / 2, span) AS running_share,
    mean_mw / nullif(peak_mw, 0) AS capacity_factor
FROM intervals
WHERE span <= 3
GROUP BY plant, plant_num, peak_mw
