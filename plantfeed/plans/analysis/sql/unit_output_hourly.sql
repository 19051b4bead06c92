SELECT
    plant,
    plant_num,
    hour,
    avg(value) FILTER (component = '발전기') AS generator_mw,
    avg(value) FILTER (component = '원자로') AS reactor_pct,
    count(*) AS reading_count
FROM readings
WHERE regexp_matches(plant_num, '\d') AND component IN ('발전기', '원자로') AND measure = '출력'
GROUP BY ALL
