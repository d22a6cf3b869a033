-- uses: extract_posting_ids
WITH listed AS (
    SELECT vacancy_id, max(fetched_at) AS last_listed_at FROM extract_posting_ids GROUP BY vacancy_id
), closed AS (
    SELECT *, 'https://board.example/vacancy/' || vacancy_id AS page
    FROM listed
    QUALIFY epoch_us(last_listed_at) < max(epoch_us(last_listed_at)) OVER () - 28 * 86400000000
), board AS (
    SELECT * FROM board_listings QUALIFY row_number() OVER (PARTITION BY link ORDER BY row_id DESC) = 1
)
SELECT link, title, company, salary_min, salary_max, region, skills_req, salary_text, vacancy_id, last_listed_at
FROM board JOIN closed ON regexp_replace(trim(link, :spaces), '/?/$', '') = page
