-- uses: extract_posting_ids
WITH listed AS (
    SELECT vacancy_id, min(fetched_at) AS listed_at FROM extract_posting_ids WHERE fetched_at IS NOT NULL GROUP BY ALL
), details AS (
    SELECT regexp_replace(url, '/$', '') AS page, min(fetched_at) AS detail_at
    FROM payloads
    WHERE source = 'board' AND kind = 'detail' AND status = 200 AND body <> ''
    GROUP BY ALL
)
SELECT vacancy_id, listed_at, detail_at, (epoch_us(detail_at) - epoch_us(listed_at)) / 1e6 AS lag_seconds,
    CASE WHEN detail_at IS NULL THEN 'missing' WHEN lag_seconds > 3600 THEN 'slow' ELSE 'prompt' END AS state
FROM listed LEFT JOIN details ON page = 'https://board.example/vacancy/' || vacancy_id
