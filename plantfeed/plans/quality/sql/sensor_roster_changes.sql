WITH rosters AS (
    SELECT
        kind,
        plant,
        snapshot_hour,
        list_distinct(list(name_eng)) AS roster,
        lag(snapshot_hour) OVER feed AS previous_hour,
        lag(roster) OVER feed AS previous_roster
    FROM raw_rows
    GROUP BY kind, plant, snapshot_hour
    WINDOW feed AS (PARTITION BY kind, plant ORDER BY snapshot_hour)
)
SELECT
    kind, plant, snapshot_hour, name_eng,
    if(list_contains(roster, name_eng), 'added', 'removed') AS change,
    previous_hour
FROM (SELECT *, unnest(roster || previous_roster) AS name_eng FROM rosters)
WHERE list_contains(roster, name_eng) != list_contains(previous_roster, name_eng)
