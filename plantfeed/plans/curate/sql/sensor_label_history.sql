WITH
hourly AS (
    SELECT kind, plant, name_eng, snapshot_hour, arg_max(label, row_pos) AS label
    FROM raw_rows
    WHERE name_eng IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM hourly
    QUALIFY label IS DISTINCT FROM
        lag(label) OVER (PARTITION BY kind, plant, name_eng ORDER BY snapshot_hour)
)
SELECT
    kind,
    plant,
    name_eng,
    (row_number() OVER sensor)::INT AS version,
    label,
    snapshot_hour AS valid_from,
    lead(snapshot_hour) OVER sensor AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW sensor AS (PARTITION BY kind, plant, name_eng ORDER BY snapshot_hour)
