-- uses: extract_posting_ids
WITH shown AS (
    SELECT 'https://board.example/vacancy/' || vacancy_id || '/' AS link, vacancy_id,
        min(payload_id) AS first_payload_id, count(*) AS pages
    FROM extract_posting_ids
    GROUP BY vacancy_id
)
SELECT * FROM shown ANTI JOIN (SELECT trim(link, :spaces) AS stored FROM board_listings)
    ON stored IN (link, rtrim(link, '/'), link || '/')
