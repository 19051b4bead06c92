WITH rain AS (
    SELECT plant, time, max(value) AS value
    FROM readings
    WHERE kind = 'weather' AND label = '강우량'
    GROUP BY ALL
)
SELECT
    d.plant, d.name_eng, d.time, d.value,
    max(r.time) AS rain_time, arg_max(r.value, r.time) AS rain_mm
FROM dose_rates AS d
LEFT JOIN rain AS r ON r.plant = d.plant AND r.time BETWEEN d.time - INTERVAL 3 HOUR AND d.time
GROUP BY ALL
