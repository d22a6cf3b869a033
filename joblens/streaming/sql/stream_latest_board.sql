-- uses: keyed_scrapes
SELECT link_key, row_id, scraped_at, title, company, salary_min, salary_max, salary_text,
    count(*) OVER (PARTITION BY link_key) AS scrapes
FROM keyed_scrapes
QUALIFY row_number() OVER (PARTITION BY link_key ORDER BY scraped_at DESC NULLS LAST, row_id DESC) = 1
