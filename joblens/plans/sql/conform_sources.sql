WITH stacked AS (
    SELECT 'feed' AS source, 0 AS source_rank, row_id, title, company, location, salary AS salary_text, link
    FROM feed_listings
    UNION ALL BY NAME
    SELECT 'remote' AS source, 1 AS source_rank, row_id, title, company, location, salary_min, salary_max, skills, link
    FROM remote_listings
    UNION ALL BY NAME
    SELECT 'registry' AS source, 2 AS source_rank, row_id, title, company, region AS location, salary_min, salary_max,
        skills_req, link
    FROM registry_listings
    UNION ALL BY NAME
    SELECT 'board' AS source, 3 AS source_rank, row_id, title, company, region AS location, salary_min, salary_max,
        salary_text, skills_req, link
    FROM board_listings
    UNION ALL BY NAME
    SELECT 'card' AS source, 4 AS source_rank, row_id, title, company, salary AS salary_text, skills, pub_date, link
    FROM card_listings
    UNION ALL BY NAME
    SELECT 'anchor' AS source, 5 AS source_rank, row_id, title, company, region AS location, salary AS salary_text, link
    FROM anchor_listings
)
SELECT source, row_id, source_rank, title, company, location,
    salary_min::DOUBLE AS salary_min, salary_max::DOUBLE AS salary_max,
    CASE
        WHEN count(salary_text) OVER (PARTITION BY source) > 0 THEN salary_text
        WHEN salary_min <> 0 AND salary_max <> 0 THEN trunc(salary_min)::HUGEINT || ' – ' || trunc(salary_max)::HUGEINT
        WHEN salary_min <> 0 THEN 'from ' || trunc(salary_min)::HUGEINT
        WHEN salary_max <> 0 THEN 'to ' || trunc(salary_max)::HUGEINT
        ELSE 'Not specified'
    END AS salary_text,
    skills, skills_req AS requirements_text, pub_date AS published_text, link AS url
FROM stacked
