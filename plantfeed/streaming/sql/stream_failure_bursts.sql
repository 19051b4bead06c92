WITH
marked AS (
    SELECT *, logged_at > INTERVAL 90 MINUTE + lag(logged_at) OVER (
        PARTITION BY plant ORDER BY logged_at
    ) AS starts
    FROM failures
    WHERE plant IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY plant ORDER BY logged_at) AS burst
    FROM marked
)
SELECT
    plant, min(logged_at) AS start_time, max(logged_at) AS end_time,
    count(*) AS failure_count, count(DISTINCT kind)::INT AS kind_count
FROM numbered
GROUP BY plant, burst
