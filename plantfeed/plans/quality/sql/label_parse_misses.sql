WITH checked AS (
    SELECT *, NOT coalesce(
        NOT regexp_matches(label, '[\r\n]') AND CASE kind
            WHEN 'pwr' THEN regexp_matches(plant_num, '\d') AND component != '' AND measure != ''
            WHEN 'radiorate' THEN regexp_matches(label, 'ERMS-.+\(MS-\d+\)')
            WHEN 'inoutwater' THEN location != '' AND parameter != ''
            ELSE contains(label, '-') AND label[strpos(label, '-') + 1] NOT IN ('', '(')
        END,
        false
    ) AS missed
    FROM distinct_rows
    WHERE kind NOT IN ('weather', 'air') AND name_eng IS NOT NULL
)
SELECT
    kind,
    plant,
    name_eng,
    count(*) AS row_count,
    count(*) FILTER (missed) AS miss_count,
    min(snapshot_hour) FILTER (missed) AS first_miss,
    max(snapshot_hour) FILTER (missed) AS last_miss,
    last(label ORDER BY snapshot_hour, row_pos) FILTER (missed) AS last_label
FROM checked
GROUP BY kind, plant, name_eng
HAVING miss_count > 0
