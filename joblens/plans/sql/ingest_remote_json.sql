WITH pages AS (
    SELECT payload_id, try_cast(body AS JSON) -> '$[*]' AS jobs FROM payloads WHERE source = 'remote' AND status = 200
), jobs AS (
    SELECT payload_id, unnest(jobs) AS job, (generate_subscripts(jobs, 1) - 1)::INT AS item_no FROM pages
)
SELECT if(json_exists(job, 'url'), job ->> 'url', '') AS link,
    if(json_exists(job, 'company'), job ->> 'company', 'Not specified') AS company,
    if(json_exists(job, 'position'), job ->> 'position', 'Not specified') AS title,
    if(json_exists(job, 'location'), job ->> 'location', 'Remote') AS location,
    if(json_exists(job, 'salary_min'), try(trunc((job ->> 'salary_min')::DOUBLE)::BIGINT), 0) AS salary_min,
    if(json_exists(job, 'salary_max'), try(trunc((job ->> 'salary_max')::DOUBLE)::BIGINT), 0) AS salary_max,
    coalesce(array_to_string(job ->> '$.tags[*]', ', '), '') AS skills,
    payload_id, item_no
FROM jobs
WHERE item_no > 0 AND json_type(job) = 'OBJECT' AND title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY payload_id, item_no) = 1
