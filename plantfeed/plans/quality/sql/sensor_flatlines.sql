WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY plant, name_eng ORDER BY time)
        - row_number() OVER (PARTITION BY plant, name_eng, value ORDER BY time) AS run
    FROM dose_rates
)
SELECT
    plant, name_eng, min(time) AS start_time, max(time) AS end_time,
    count(*) AS reading_count, value
FROM numbered
GROUP BY plant, name_eng, value, run
HAVING reading_count >= 6
