WITH
intervals AS (
    SELECT
        *,
        strftime(time, '%Y-%m') AS month,
        date_diff('second', previous_time, time) / 3600 AS span
    FROM unit_outputs
),
peaks AS (
    SELECT *, greatest(max(output) OVER (PARTITION BY plant, plant_num, month), 0) AS peak_mw
    FROM intervals
),
ratings AS (
    SELECT plant, plant_num, arg_max_null(rated_mw, entry_id) AS rated_mw
    FROM generating_units
    GROUP BY ALL
)
SELECT
    plant,
    plant_num,
    month,
    sum(span) AS covered_hours,
    peak_mw,
    weighted_avg((greatest(previous_output, 0) + greatest(output, 0)) / 2, span) AS mean_mw,
    weighted_avg(((previous_output > 0)::INT + (output > 0)::INT) / 2, span) AS running_share,
    rated_mw,
    if(rated_mw > 0, mean_mw / rated_mw, NULL) AS capacity_factor
FROM peaks LEFT JOIN ratings USING (plant, plant_num)
WHERE span <= 3
GROUP BY plant, plant_num, month, peak_mw, rated_mw
