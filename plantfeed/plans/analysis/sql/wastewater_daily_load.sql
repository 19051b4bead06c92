WITH hourly AS (
    SELECT plant, day, hour, type, avg(value) AS value
    FROM readings
    WHERE kind = 'wastewater' AND value >= 0
        AND NOT regexp_matches(label, '[\n\r\x{85}\x{2028}\x{2029}]')
    GROUP BY ALL
)
SELECT
    plant,
    day,
    pollutant.type,
    count(*) AS hour_count,
    sum(flow.value) AS volume_m3,
    sum(flow.value * pollutant.value) / 1000 AS load_kg,
    1000 * load_kg / nullif(volume_m3, 0) AS weighted_mg_l
FROM hourly AS flow JOIN hourly AS pollutant USING (plant, day, hour)
WHERE flow.type = '유량' AND pollutant.type IN ('T-N', 'COD', 'SS')
GROUP BY plant, day, pollutant.type
