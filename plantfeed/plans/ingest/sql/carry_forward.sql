WITH RECURSIVE
stored AS (SELECT DISTINCT plant, snapshot_hour AS hour FROM raw_pwr),
holes AS MATERIALIZED (SELECT plant, hour FROM failures WHERE kind = 'pwr' EXCEPT FROM stored),
served AS (
    SELECT plant, hour, hour AS source_hour FROM stored
    UNION ALL
    SELECT h.plant, h.hour, s.source_hour
    FROM served AS s JOIN holes AS h ON h.plant = s.plant AND h.hour = s.hour + INTERVAL 1 HOUR
)
SELECT DISTINCT
    s.plant, hour AS snapshot_hour, row_pos, label, name_eng, time_text, value_text, source_hour,
    source_hour != hour AS is_carried
FROM served AS s JOIN raw_pwr AS r ON r.plant = s.plant AND r.snapshot_hour = s.source_hour
