WITH
gaps AS (
    SELECT
        *,
        lead(time) OVER monitor AS next_time,
        lead(value) OVER monitor AS next_value,
        date_diff('second', time, next_time) AS gap_seconds
    FROM dose_rates
    WINDOW monitor AS (PARTITION BY plant, name_eng ORDER BY time)
    QUALIFY gap_seconds <= 6 * 3600
),
spanned AS (
    SELECT *, unnest(generate_series(hour, next_time, INTERVAL 1 HOUR)) AS grid_time FROM gaps
)
SELECT
    plant, name_eng, grid_time,
    value + (next_value - value) * date_diff('second', time, grid_time) / gap_seconds AS value,
    gap_seconds
FROM spanned
WHERE time < grid_time AND grid_time < next_time
UNION ALL SELECT plant, name_eng, time, value, 0 FROM dose_rates WHERE time = hour
