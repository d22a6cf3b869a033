-- uses: keyed_scrapes
WITH counted AS (
    SELECT *, to_json([title, salary_min::TEXT, salary_max::TEXT, salary_text]) AS state
    FROM keyed_scrapes
    WHERE scraped_at IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY link_key, scraped_at)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY link_key ORDER BY scraped_at) AS opens FROM counted
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY link_key ORDER BY scraped_at))::INT AS version_no FROM marked
)
SELECT link_key, version_no, title, salary_min, salary_max, salary_text, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY link_key ORDER BY version_no) AS valid_to, count(*) AS scrapes
FROM numbered
GROUP BY link_key, version_no, title, salary_min, salary_max, salary_text
