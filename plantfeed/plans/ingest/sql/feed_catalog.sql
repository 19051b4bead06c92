SELECT
    kind,
    plant,
    kind_ord,
    row_number() OVER (PARTITION BY kind ORDER BY plant_no, plant) - 1 AS plant_ord
FROM feeds JOIN kinds USING (kind)
