SELECT source, batch_id, count(*) AS responses, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (status = 200 AND coalesce(body, '') = '') AS empty_bodies,
    (responses - failed - empty_bodies) / responses AS usable_share,
    coalesce(sum(length(body)), 0)::BIGINT AS body_chars,
    min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (SELECT *, count(*) AS copies FROM payloads GROUP BY ALL)
GROUP BY source, batch_id
