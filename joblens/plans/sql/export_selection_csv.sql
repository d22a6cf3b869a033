-- uses: load_postings
WITH written AS (
    SELECT posting_id, salary_mid, published_at, nullif(regexp_replace(
        COLUMNS(['source', 'title', 'company', 'loc_en', 'specialty', 'salary_text', 'skills', 'url']),
        '\r\n?', chr(10), 'g'
    ), '')
    FROM load_postings
    WHERE specialty IN ('Backend', 'Frontend', 'Full Stack') AND salary_mid BETWEEN 100000 AND 300000
)
SELECT posting_id, source, title, company, loc_en, specialty, salary_mid, salary_text, skills, published_at, url
FROM written
