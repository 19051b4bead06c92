WITH RECURSIVE
series AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (monitor ORDER BY time) AS place,
        median(value) OVER monitor AS baseline
    FROM dose_rates
    WINDOW monitor AS (PARTITION BY plant, name_eng)
    QUALIFY count(*) OVER monitor >= 12 AND baseline > 0
),
scores AS (
    SELECT DISTINCT plant, name_eng, 0::BIGINT AS place, 0::DOUBLE AS score FROM series
    UNION ALL
    SELECT r.plant, r.name_eng, r.place, greatest(0, score + value / baseline - 1.1)
    FROM scores AS s
    JOIN series AS r ON r.plant = s.plant AND r.name_eng = s.name_eng AND r.place = s.place + 1
)
SELECT
    plant,
    name_eng,
    count(*) AS reading_count,
    baseline,
    max(if(score < 1e-9, 0, score)) AS peak_score,
    arg_max(if(score < 1e-9, 0, score), time) AS final_score,
    min(time) FILTER (score > 2) AS alarm_time
FROM series JOIN scores USING (plant, name_eng, place)
GROUP BY ALL
