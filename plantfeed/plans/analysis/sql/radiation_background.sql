WITH RECURSIVE
passes AS (
    SELECT plant, name_eng, value, 0 AS pass
    FROM dose_rates
    QUALIFY count(*) OVER (PARTITION BY plant, name_eng) >= 12
    UNION ALL
    SELECT plant, name_eng, value, pass + 1
    FROM (
        SELECT *, min(value) OVER monitor < max(value) OVER monitor
            AND abs(value - avg(value) OVER monitor) > 3 * stddev_samp(value) OVER monitor
            AS outlying
        FROM passes
        WINDOW monitor AS (PARTITION BY plant, name_eng)
    )
    QUALIFY NOT outlying AND bool_or(outlying) OVER (PARTITION BY plant, name_eng)
)
SELECT
    plant,
    name_eng,
    max(count(*)) OVER monitor AS reading_count,
    count(*) AS kept_count,
    pass AS rounds,
    avg(value) AS background,
    stddev_samp(value) AS spread
FROM passes
GROUP BY plant, name_eng, pass
WINDOW monitor AS (PARTITION BY plant, name_eng)
QUALIFY pass = max(pass) OVER monitor
