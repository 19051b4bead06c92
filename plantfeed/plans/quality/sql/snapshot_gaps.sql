WITH
expected AS (
    SELECT kind, plant, unnest((SELECT list(snapshot_hour) FROM raw_hours)) AS snapshot_hour
    FROM feeds
),
missing AS (
    SELECT *, snapshot_hour
        - to_hours(row_number() OVER (PARTITION BY kind, plant ORDER BY snapshot_hour)) AS gap
    FROM expected ANTI JOIN raw_rows USING (kind, plant, snapshot_hour)
)
SELECT
    kind,
    plant,
    min(snapshot_hour) AS start_hour,
    max(snapshot_hour) AS end_hour,
    count(*) AS hours_missing,
    count(*) = (SELECT count(*) FROM raw_hours) AS never_delivered
FROM missing
GROUP BY kind, plant, gap
