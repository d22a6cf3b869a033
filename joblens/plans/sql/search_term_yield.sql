-- uses: extract_posting_ids
WITH seen AS (
    SELECT *, min(payload_id) OVER vacancy AS first_payload_id, count(DISTINCT search_term) OVER vacancy AS terms
    FROM extract_posting_ids
    WHERE search_term IS NOT NULL
    WINDOW vacancy AS (PARTITION BY vacancy_id)
)
SELECT search_term, count(DISTINCT payload_id) AS pages, count(*) AS sightings, count(DISTINCT vacancy_id) AS vacancies,
    count(*) FILTER (payload_id = first_payload_id) AS found_first,
    count(DISTINCT vacancy_id) FILTER (terms = 1) AS found_only
FROM seen
GROUP BY search_term
