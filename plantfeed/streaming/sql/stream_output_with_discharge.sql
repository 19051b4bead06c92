SELECT DISTINCT
    plant,
    p.name_eng AS power_tag, p.time AS power_time, p.value AS reactor_pct,
    w.name_eng AS water_tag, w.time AS water_time, w.value AS discharge_temp
FROM sensor_rows AS p JOIN sensor_rows AS w USING (plant)
WHERE p.kind = 'pwr' AND p.label LIKE '%원자로 출력%'
    AND w.kind = 'inoutwater' AND w.label LIKE '배수구-수온%'
    AND w.time >= p.time AND w.time < p.time + INTERVAL 90 MINUTE
