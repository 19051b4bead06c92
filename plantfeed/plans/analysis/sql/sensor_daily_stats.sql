SELECT
    kind,
    plant,
    name_eng,
    day,
    count(*) AS reading_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    arg_max(value, time) AS closing_value
FROM readings
WHERE kind != 'air'
GROUP BY ALL
