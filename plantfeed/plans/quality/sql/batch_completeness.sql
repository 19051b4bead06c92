WITH
batches AS (
    SELECT
        kind,
        (SELECT count(*) FROM feeds WHERE feeds.kind = kinds.kind) AS expected_plants,
        unnest((SELECT list(snapshot_hour) FROM raw_hours)) AS snapshot_hour
    FROM kinds
),
arrived AS (
    SELECT *, plant_no IS NOT NULL AS listed FROM typed_rows LEFT JOIN feeds USING (kind, plant)
)
SELECT
    kind,
    snapshot_hour,
    expected_plants,
    count(DISTINCT plant) FILTER (listed) - count(DISTINCT plant) FILTER (listed AND is_late)
        AS punctual_plants,
    count(DISTINCT plant) FILTER (listed AND is_late) AS late_plants,
    expected_plants - count(DISTINCT plant) FILTER (listed) AS missing_plants,
    count(DISTINCT plant) FILTER (NOT listed) AS unlisted_plants,
    missing_plants = 0 AS complete,
    max(landed_at) FILTER (listed) AS last_landed_at
FROM batches LEFT JOIN arrived USING (kind, snapshot_hour)
GROUP BY kind, snapshot_hour, expected_plants
