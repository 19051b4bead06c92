WITH
sided AS (
    SELECT *, if(value < 6.0, 'low', if(value > 8.5, 'high', 'within')) AS side
    FROM readings
    WHERE kind = 'wastewater' AND regexp_extract(label, '-([^(]*)', 1) = 'pH'
),
marked AS (
    SELECT *,
        side != lag(side) OVER sensor OR time > lag(time) OVER sensor + INTERVAL 3 HOUR AS starts
    FROM sided
    WINDOW sensor AS (PARTITION BY plant, name_eng ORDER BY time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY plant, name_eng ORDER BY time) AS run
    FROM marked
)
SELECT
    plant, name_eng, min(time) AS start_time, max(time) AS end_time, side,
    count(*) AS reading_count, if(side = 'low', min(value), max(value)) AS worst_value
FROM numbered
WHERE side != 'within'
GROUP BY plant, name_eng, run, side
