-- uses: extract_posting_ids, new_board_links
WITH listed AS (
    SELECT vacancy_id, max(fetched_at) AS last_listed_at FROM extract_posting_ids GROUP BY vacancy_id
), fetched AS (
    SELECT regexp_replace(url, '/$', '') || '/' AS link
    FROM payloads
    WHERE source = 'board' AND kind = 'detail' AND status = 200 AND body <> ''
)
SELECT vacancy_id, link, first_payload_id, last_listed_at
FROM new_board_links JOIN listed USING (vacancy_id) ANTI JOIN fetched USING (link)
