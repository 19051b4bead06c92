WITH
snapshots AS (
    SELECT kind, plant, snapshot_hour,
        list((row_pos, label, name_eng, time_text, value_text, grade) ORDER BY row_pos) AS content
    FROM distinct_rows
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(
        lag(snapshot_hour) OVER feed = snapshot_hour - INTERVAL 1 HOUR
            AND lag(content) OVER feed IS NOT DISTINCT FROM content,
        false
    ) AS is_copy
    FROM snapshots
    WINDOW feed AS (PARTITION BY kind, plant ORDER BY snapshot_hour)
)
SELECT
    kind,
    plant,
    snapshot_hour,
    max(snapshot_hour) FILTER (NOT is_copy) OVER (PARTITION BY kind, plant ORDER BY snapshot_hour)
        AS source_hour,
    date_diff('hour', source_hour, snapshot_hour) AS age_hours,
    len(content) AS row_count
FROM marked
QUALIFY is_copy
