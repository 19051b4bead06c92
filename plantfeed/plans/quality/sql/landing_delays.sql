WITH snapshots AS (
    SELECT kind, greatest(0, date_sub('hour', snapshot_hour, max(landed_at))) AS wait_hours
    FROM raw_rows
    GROUP BY kind, plant, snapshot_hour
)
SELECT DISTINCT
    kind,
    wait_hours,
    count(*) OVER (PARTITION BY kind, wait_hours) AS snapshot_count,
    cume_dist() OVER (PARTITION BY kind ORDER BY wait_hours) AS landed_share
FROM snapshots
