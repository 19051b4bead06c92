SELECT
    plant,
    hour - to_hours(back) AS window_start,
    count(*) AS reading_count,
    count(DISTINCT name_eng) AS monitor_count,
    avg(value) AS mean_value,
    max(value) AS max_value
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM dose_rates)
GROUP BY ALL
