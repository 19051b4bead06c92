WITH
hourly AS (
    SELECT
        plant,
        avg(value) FILTER (kind = 'pwr' AND label LIKE '%원자로 출력%') AS x,
        avg(value) FILTER (kind = 'inoutwater' AND label LIKE '배수구-수온%')
            - avg(value) FILTER (kind = 'inoutwater' AND label LIKE '취수구-수온%') AS y
    FROM readings
    GROUP BY plant, hour
    HAVING x IS NOT NULL AND y IS NOT NULL
),
lines AS (
    SELECT plant, count(*) AS hour_count,
        regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM hourly
    GROUP BY plant
    HAVING hour_count >= 12 AND stddev_pop(x) > 0.001
)
SELECT plant, hour_count, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM lines JOIN hourly USING (plant)
GROUP BY ALL
