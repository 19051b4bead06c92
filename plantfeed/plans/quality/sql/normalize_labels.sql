SELECT
    kind, plant, label, count(*) AS row_count,
    plant_num, component, measure, location, parameter, type
FROM typed_rows
WHERE label IS NOT NULL
GROUP BY ALL
