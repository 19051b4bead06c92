WITH
weather AS (
    SELECT *, CASE WHEN label = '풍향' AND value BETWEEN 0 AND 360
        THEN floor((value + 11.25) / 22.5)::INT % 16 END AS sector
    FROM readings
    WHERE kind = 'weather'
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY plant, hour, label) AS in_hour,
        count(*) OVER (PARTITION BY plant, day, sector) AS in_sector
    FROM weather
)
SELECT
    plant,
    day,
    min(value) FILTER (label = '온도') AS min_temp,
    max(value) FILTER (label = '온도') AS max_temp,
    avg(value) FILTER (label = '습도') AS mean_humidity,
    max(value) FILTER (label = '풍속') AS max_wind,
    sum(value / in_hour) FILTER (label = '강우량') AS rain_mm,
    first(sector ORDER BY in_sector DESC, sector) FILTER (sector IS NOT NULL) AS prevailing_sector
FROM counted
GROUP BY ALL
