WITH by_plant AS (
    SELECT
        logged_at::DATE AS day,
        source,
        coalesce(kind, 'sukub') AS kind,
        split_part(message, ':', 1) AS cause,
        plant,
        count(*) AS n
    FROM failures
    GROUP BY ALL
)
SELECT
    day,
    source,
    kind,
    cause,
    sum(n)::BIGINT AS failure_count,
    count(plant) AS plant_count,
    first(plant ORDER BY n DESC, plant) FILTER (plant IS NOT NULL) AS worst_plant,
    sum(n) / sum(sum(n)) OVER (PARTITION BY day) AS day_share
FROM by_plant
GROUP BY day, source, kind, cause
