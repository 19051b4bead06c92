SELECT
    kind,
    plant,
    snapshot_hour::DATE AS day,
    count(*) AS row_count,
    count(*) FILTER (age IS NULL) AS untimed_count,
    count(*) FILTER (age > 7200) AS stale_count,
    count(*) FILTER (age < 0) AS future_count,
    median(age::DOUBLE) AS median_age,
    max(age) AS max_age
FROM (SELECT *, date_diff('second', time, snapshot_hour) + 3600 AS age FROM distinct_rows)
GROUP BY ALL
