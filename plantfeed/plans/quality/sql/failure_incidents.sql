WITH RECURSIVE
sightings AS (
    SELECT DISTINCT plant, hour, regexp_extract(message, 'http://([^/ ]*)', 1) AS host,
        dense_rank() OVER (ORDER BY hour, plant) AS node
    FROM failures
    WHERE plant IS NOT NULL
),
links AS (
    SELECT a.node, b.node AS other
    FROM sightings AS a JOIN sightings AS b USING (hour, host)
    WHERE host != ''
    UNION
    SELECT a.node, b.node
    FROM sightings AS a JOIN sightings AS b USING (plant)
    WHERE abs(date_diff('hour', a.hour, b.hour)) <= 1
),
reached AS (
    SELECT node, node AS origin FROM links GROUP BY node HAVING min(other) = node
    UNION
    SELECT other, origin FROM reached JOIN links USING (node)
),
members AS (
    SELECT plant, hour, min(origin) AS origin FROM sightings JOIN reached USING (node) GROUP BY ALL
)
SELECT
    plant,
    hour,
    min(hour) OVER incident AS incident_start,
    arg_min(plant, (hour, plant)) OVER incident AS incident_plant,
    max(hour) OVER incident AS incident_end,
    count(DISTINCT plant) OVER incident AS plant_count
FROM members
WINDOW incident AS (PARTITION BY origin)
