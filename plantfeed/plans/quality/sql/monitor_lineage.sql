WITH RECURSIVE
tags AS (
    SELECT plant, name_eng, min(snapshot_hour) AS first_hour, max(snapshot_hour) AS last_hour
    FROM raw_radiorate
    WHERE name_eng IS NOT NULL
    GROUP BY ALL
),
labelled AS (
    SELECT DISTINCT plant, name_eng, label FROM raw_radiorate WHERE label != '' AND name_eng NOTNULL
),
links AS (
    SELECT DISTINCT plant, a.name_eng, b.name_eng AS other
    FROM labelled AS a JOIN labelled AS b USING (plant, label)
),
reached AS (
    SELECT plant, name_eng, name_eng AS relative, first_hour AS since FROM tags
    UNION
    SELECT plant, other, relative, since FROM reached JOIN links USING (plant, name_eng)
)
SELECT
    plant, name_eng, first_hour, last_hour,
    first(relative ORDER BY since, relative) AS original_tag,
    count(*) AS tag_count
FROM tags JOIN reached USING (plant, name_eng)
GROUP BY ALL
