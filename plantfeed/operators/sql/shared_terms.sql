-- The terms that the definitions share.
WITH
kinds AS (
    SELECT kind, (place - 1)::INT AS kind_ord
    FROM unnest(['pwr', 'weather', 'air', 'radiorate', 'inoutwater', 'wastewater'])
        WITH ORDINALITY AS listed(kind, place)
),
feeds AS (
    SELECT kind, plant, plant_no FROM plants JOIN kinds ON list_contains(plants.kinds, kind)
),
raw_rows AS (
    SELECT 'pwr' AS kind, * FROM raw_pwr
    UNION ALL BY NAME SELECT 'weather' AS kind, * FROM raw_weather
    UNION ALL BY NAME SELECT 'air' AS kind, * FROM raw_air
    UNION ALL BY NAME SELECT 'radiorate' AS kind, * FROM raw_radiorate
    UNION ALL BY NAME SELECT 'inoutwater' AS kind, * FROM raw_inoutwater
    UNION ALL BY NAME SELECT 'wastewater' AS kind, * FROM raw_wastewater
),
raw_hours AS (
    SELECT unnest(generate_series(min(snapshot_hour), max(snapshot_hour), INTERVAL 1 HOUR))
        AS snapshot_hour
    FROM raw_rows
),
typed_rows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}')
                AND time_text NOT LIKE '0000%'
            THEN try_cast(time_text AS TIMESTAMP) END AS time,
        CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS value,
        coalesce(regexp_full_match(grade, '[A-G]'), false) AS graded,
        landed_at >= snapshot_hour + INTERVAL 1 HOUR AS is_late,
        CASE kind WHEN 'pwr'
            THEN if(label LIKE '신%', '신', '') || regexp_extract(string_split(label, ' ')[1], '\d+')
        END AS plant_num,
        CASE kind WHEN 'pwr' THEN string_split(label, ' ')[2] END AS component,
        CASE kind WHEN 'pwr' THEN string_split(label, ' ')[3] END AS measure,
        CASE kind
            WHEN 'radiorate'
                THEN regexp_extract(label, 'ERMS-([^\n\r\x{85}\x{2028}\x{2029}]*)\(MS-\d+\)', 1)
            WHEN 'inoutwater' THEN string_split(label, '-')[1]
        END AS location,
        CASE kind WHEN 'inoutwater' THEN string_split(label, '-')[2] END AS parameter,
        CASE kind
            WHEN 'weather' THEN label
            WHEN 'wastewater' THEN regexp_extract(
                label,
                '-([^(\n\r\x{85}\x{2028}\x{2029}]*)(\(|(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z)',
                1
            )
        END AS type
    FROM raw_rows
),
distinct_rows AS (SELECT DISTINCT * FROM typed_rows),
curated_rows AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY kind, snapshot_hour ORDER BY plant_no, plant, row_pos) - 1
            AS id
    FROM typed_rows JOIN feeds USING (kind, plant)
),
last_reruns AS (
    SELECT * FROM snapshot_reruns
    QUALIFY row_number() OVER (
        PARTITION BY kind, plant, snapshot_hour ORDER BY stored_at DESC, rerun_id DESC
    ) = 1
),
sensor_rows AS (
    SELECT *, time::DATE AS day, date_trunc('hour', time) AS hour
    FROM distinct_rows
    WHERE name_eng IS NOT NULL AND time IS NOT NULL AND (value IS NOT NULL OR graded)
),
readings AS (
    SELECT * FROM sensor_rows
    QUALIFY row_number() OVER (
        PARTITION BY kind, plant, name_eng, time ORDER BY snapshot_hour DESC, row_pos DESC
    ) = 1
),
dose_rates AS (SELECT plant, name_eng, time, hour, value FROM readings WHERE kind = 'radiorate'),
unit_outputs AS (
    SELECT
        plant,
        plant_num,
        time,
        max(value) AS output,
        lag(time) OVER unit AS previous_time,
        lag(max(value)) OVER unit AS previous_output,
        lead(time) OVER unit AS next_time
    FROM readings
    WHERE regexp_matches(plant_num, '\d') AND component = '발전기' AND measure = '출력'
    GROUP BY plant, plant_num, time
    WINDOW unit AS (PARTITION BY plant, plant_num ORDER BY time)
),
log_parts AS (
    SELECT line_id, line_text, unnest(regexp_extract(
        line_text,
        '(?s)^([[:alnum:]]+) \[(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\] '
            || '(?:\[Kind: ([[:alnum:]]+) GenName: ([[:alnum:]]+)\] )?'
            || '\[(Requesting data|Copying data|Saving to S3)\] (.*)',
        ['source', 'stamp', 'kind', 'plant', 'stage', 'message']
    ))
    FROM crawl_log
),
log_records AS (
    SELECT
        line_id,
        line_text,
        source,
        try_cast(stamp AS TIMESTAMP) AS logged_at,
        nullif(kind, '') AS kind,
        nullif(plant, '') AS plant,
        stage,
        message
    FROM log_parts
    WHERE logged_at IS NOT NULL AND stamp NOT LIKE '0000%'
),
failures AS (
    SELECT DISTINCT * EXCLUDE (line_id), date_trunc('hour', logged_at) AS hour
    FROM log_records
    WHERE stage = 'Requesting data'
)
