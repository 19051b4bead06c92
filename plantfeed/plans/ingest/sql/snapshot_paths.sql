WITH
matched AS (
    SELECT file_path, string_split(file_path, '/') AS parts,
        try_strptime(parts[-1], '%Y-%m-%d_%H.csv') AS snapshot_hour
    FROM snapshot_files
    WHERE regexp_full_match(
        file_path, 'raw/(sukub|[a-z]+/[[:alnum:]]+)/\d{4}-\d\d-\d\d_([01]\d|2[0-3])\.csv'
    )
),
snapshots AS (
    SELECT
        file_path,
        if(len(parts) = 4, 'plant', 'grid') AS layout,
        parts[2] AS kind,
        if(len(parts) = 4, parts[3], NULL) AS plant,
        snapshot_hour,
        replace(file_path, parts[-1], strftime(snapshot_hour - INTERVAL 1 HOUR, '%Y-%m-%d_%H.csv'))
            AS previous_path
    FROM matched
    WHERE snapshot_hour IS NOT NULL AND (len(parts) = 3 OR parts[2] IN (SELECT kind FROM kinds))
)
SELECT
    file_path, coalesce(layout, 'stray') AS layout, kind, plant, snapshot_hour, previous_path,
    previous_path IN (SELECT file_path FROM snapshot_files) AS previous_exists,
    if(plant IS NULL, NULL, 'transform/' || kind || strftime(snapshot_hour, '/%Y-%m-%d_%H/'))
        AS curated_path
FROM snapshot_files LEFT JOIN snapshots USING (file_path)
