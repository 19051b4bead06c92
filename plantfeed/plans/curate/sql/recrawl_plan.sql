WITH
contents AS (
    SELECT kind, plant, snapshot_hour,
        list((row_pos, label, name_eng, time_text, value_text, grade) ORDER BY row_pos) AS content
    FROM distinct_rows
    GROUP BY ALL
),
states AS (
    SELECT own.kind, own.plant, own.snapshot_hour, len(own.content) AS item_count,
        if(own.content IS NOT DISTINCT FROM prior.content, 'carried', 'fresh') AS state
    FROM contents own
    LEFT JOIN contents prior ON prior.kind = own.kind AND prior.plant = own.plant
        AND prior.snapshot_hour = own.snapshot_hour - INTERVAL 1 HOUR
),
offers AS (
    SELECT kind, plant, snapshot_hour AS source_hour, len(items) AS item_count, rerun_id
    FROM last_reruns
    WHERE len(items) > 0
    UNION ALL
    SELECT kind, plant, snapshot_hour, item_count, NULL
    FROM states ANTI JOIN last_reruns USING (kind, plant, snapshot_hour)
    WHERE state = 'fresh'
),
gaps AS (
    SELECT kind, plant, snapshot_hour, coalesce(state, 'lost') AS state
    FROM feeds CROSS JOIN raw_hours LEFT JOIN states USING (kind, plant, snapshot_hour)
    WHERE state IS DISTINCT FROM 'fresh'
)
SELECT
    gaps.*,
    CASE date_diff('hour', snapshot_hour, source_hour)
        WHEN 0 THEN 'rerun' WHEN -1 THEN 'previous' WHEN 1 THEN 'next' ELSE 'none'
    END AS remedy,
    source_hour,
    item_count,
    rerun_id
FROM gaps
LEFT JOIN offers ON offers.kind = gaps.kind AND offers.plant = gaps.plant
    AND abs(date_diff('hour', snapshot_hour, source_hour)) <= 1
    AND NOT (state = 'carried' AND source_hour < snapshot_hour AND rerun_id IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY gaps.kind, gaps.plant, snapshot_hour
    ORDER BY source_hour != snapshot_hour, source_hour
) = 1
