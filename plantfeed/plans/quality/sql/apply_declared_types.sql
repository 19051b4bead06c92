SELECT
    kind, plant, snapshot_hour, row_pos, name_eng, time, value, grade,
    CASE WHEN time_text IS NULL THEN 'missing' WHEN time IS NULL THEN 'bad' ELSE 'ok' END
        AS time_state,
    CASE
        WHEN kind = 'air' THEN NULL
        WHEN value_text IS NULL THEN 'missing'
        WHEN value IS NULL THEN 'bad'
        ELSE 'ok'
    END AS value_state,
    coalesce('bad' IN (time_state, value_state), false) AS rejected
FROM distinct_rows
