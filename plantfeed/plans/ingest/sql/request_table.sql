WITH
endpoints AS (
    SELECT 'plant' AS source, kind, plant, 'http://plants.feeds.example/live/' || kind AS url
    FROM feeds
    UNION ALL SELECT 'grid', 'sukub', NULL, 'http://grid.feeds.example/balance'
),
calls AS (
    SELECT kind, plant, date_trunc('hour', requested_at) AS hour FROM plant_responses
    UNION SELECT 'sukub', NULL, date_trunc('hour', requested_at) FROM grid_responses
),
period AS (
    SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM calls WHERE plant IS NOT NULL
),
planned AS (SELECT *, unnest((FROM period)) AS hour FROM endpoints)
SELECT
    concat_ws('/', 'raw', p.kind, p.plant, strftime(p.hour, '%Y-%m-%d_%H.csv')) AS file_path,
    source,
    p.kind,
    p.plant AS gen_name,
    p.hour AS snapshot_hour,
    url,
    c.hour IS NOT NULL AS was_called
FROM planned AS p
LEFT JOIN calls AS c ON p.kind = c.kind AND p.plant IS NOT DISTINCT FROM c.plant AND p.hour = c.hour
