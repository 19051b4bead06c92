SELECT
    plant, name_eng, time, value,
    avg(value) OVER history AS baseline,
    count(*) OVER history AS history_count,
    value / baseline AS ratio
FROM dose_rates
WINDOW history AS (
    PARTITION BY plant, name_eng ORDER BY time
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
QUALIFY history_count >= 12 AND baseline > 0 AND ratio > 1.5
