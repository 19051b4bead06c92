WITH hourly AS (
    SELECT plant, day, hour,
        round(max(value) FILTER (location = '배수구') - min(value) FILTER (location = '취수구'), 6)
            AS rise
    FROM readings
    WHERE parameter = '수온'
    GROUP BY ALL
)
SELECT
    plant, day, count(*) AS hour_count, avg(rise) AS mean_rise, max(rise) AS max_rise,
    first(hour ORDER BY rise DESC, hour) AS peak_hour
FROM hourly
WHERE rise IS NOT NULL
GROUP BY ALL
