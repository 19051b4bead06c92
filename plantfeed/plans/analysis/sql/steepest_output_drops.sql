WITH drops AS (
    SELECT
        plant, plant_num, time, previous_output AS output_before, output AS output_after,
        round(previous_output - output, 6) AS drop_mw
    FROM unit_outputs
    WHERE time <= previous_time + INTERVAL 2 HOUR AND drop_mw > 0
)
SELECT
    time::DATE AS day,
    (row_number() OVER (PARTITION BY day ORDER BY drop_mw DESC, time, plant, plant_num))::INT
        AS rank,
    *
FROM drops
QUALIFY rank <= 10
