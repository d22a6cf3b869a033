-- uses: employer_postings
WITH jobs AS (
    SELECT *, trim(regexp_replace(lower(title), '[' || :spaces || ']+', ' ', 'g')) AS title_key,
        lag(salary_mid) OVER (PARTITION BY employer, title_key ORDER BY collected_at, posting_id) AS salary_before
    FROM employer_postings
    WHERE url IS NOT NULL AND collected_at IS NOT NULL AND title_key <> ''
)
SELECT employer, title_key, count(DISTINCT url) AS urls, count(*) AS postings,
    min(collected_at) AS first_seen, max(collected_at) AS last_seen,
    first(salary_mid ORDER BY collected_at, posting_id) AS first_salary,
    last(salary_mid ORDER BY collected_at, posting_id) AS last_salary,
    count(*) FILTER (salary_mid > salary_before) AS raises
FROM jobs
GROUP BY employer, title_key
HAVING urls >= 2
