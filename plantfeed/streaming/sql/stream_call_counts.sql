SELECT
    kind,
    date_trunc('hour', requested_at) AS hour,
    count(*) AS call_count,
    sum(if(body IS NULL, 10, least(len(errors) + 1, 10)))::BIGINT AS try_count,
    count(*) FILTER (body IS NULL) AS unanswered_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS byte_count
FROM (SELECT DISTINCT * FROM plant_responses)
GROUP BY ALL
