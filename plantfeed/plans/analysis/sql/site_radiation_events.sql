WITH
ratios AS (
    SELECT plant, name_eng, hour, round(max(value) / usual, 6) AS ratio
    FROM (SELECT *, median(value) OVER (PARTITION BY plant, name_eng) AS usual FROM dose_rates)
    WHERE usual > 0
    GROUP BY plant, name_eng, hour, usual
),
raised_hours AS (
    SELECT plant, hour,
        hour - row_number() OVER (PARTITION BY plant ORDER BY hour) * INTERVAL 1 HOUR AS run
    FROM ratios
    GROUP BY plant, hour
    HAVING count_if(ratio > 1.2) >= greatest(2, count(*) / 4)
),
episodes AS (
    SELECT plant, min(hour) AS start_hour, max(hour) AS end_hour,
        count(DISTINCT name_eng) AS monitor_count, max(ratio) AS peak_ratio
    FROM raised_hours JOIN ratios USING (plant, hour)
    WHERE ratio > 1.2
    GROUP BY plant, run
),
with_rain AS (
    SELECT *, (
        SELECT max(value) FROM readings
        WHERE kind = 'weather' AND label = '강우량' AND readings.plant = episodes.plant
            AND hour BETWEEN start_hour - INTERVAL 1 HOUR AND end_hour
    ) AS max_rain
    FROM episodes
)
SELECT *, if(max_rain IS NULL, 'unknown', if(max_rain > 0, 'rain', 'unexplained')) AS cause
FROM with_rain
