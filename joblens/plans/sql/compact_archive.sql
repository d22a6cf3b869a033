-- uses: load_postings
WITH per_url AS (
    SELECT posting_id, url, source, title, company, specialty, salary_mid, collected_at,
        count(*) OVER (PARTITION BY url) AS copies
    FROM load_postings
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY collected_at DESC NULLS LAST, posting_id DESC) = 1
)
SELECT * FROM per_url
QUALIFY row_number() OVER (PARTITION BY title, company ORDER BY collected_at DESC NULLS LAST, posting_id DESC) = 1
