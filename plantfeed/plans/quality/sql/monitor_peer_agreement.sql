WITH
levels AS (
    SELECT plant, name_eng, hour, arg_max(value, time) AS level FROM dose_rates GROUP BY ALL
),
compared AS (
    SELECT *, median(level) OVER site AS site_level
    FROM levels
    WINDOW site AS (PARTITION BY plant, hour)
    QUALIFY count(*) OVER site >= 3
)
SELECT
    plant,
    name_eng,
    count(*) AS hour_count,
    avg(abs(level - site_level)) AS mean_abs_gap,
    CASE WHEN count(DISTINCT level) > 1 AND count(DISTINCT site_level) > 1
        THEN corr(level, site_level) END AS correlation
FROM compared
GROUP BY plant, name_eng
HAVING hour_count >= 12
