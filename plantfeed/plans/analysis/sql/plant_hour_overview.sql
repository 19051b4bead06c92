SELECT
    plant,
    hour,
    avg(value) FILTER (kind = 'pwr' AND label LIKE '%원자로 출력%') AS reactor_pct,
    avg(value) FILTER (kind = 'weather' AND label = '온도') AS air_temp,
    avg(value) FILTER (kind = 'weather' AND label = '풍속') AS wind_speed,
    avg(value) FILTER (kind = 'inoutwater' AND label LIKE '배수구-수온%') AS discharge_temp,
    avg(value) FILTER (kind = 'wastewater' AND label LIKE '%-pH%') AS effluent_ph,
    max(value) FILTER (kind = 'radiorate') AS max_dose_rate,
    max(grade) AS max_grade,
    count(DISTINCT kind)::INT AS kind_count
FROM readings
GROUP BY ALL
