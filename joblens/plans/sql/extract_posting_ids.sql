WITH pages AS (
    SELECT DISTINCT payload_id, search_term, fetched_at, regexp_extract_all(body, '/vacancy/([0-9]+)/', 1) AS ids
    FROM payloads
    WHERE source = 'board' AND kind = 'list' AND status = 200
)
SELECT payload_id, vacancy_id,
    row_number() OVER (PARTITION BY payload_id ORDER BY list_position(ids, vacancy_id))::INT AS id_no,
    search_term, fetched_at
FROM (SELECT *, unnest(list_distinct(ids)) AS vacancy_id FROM pages)
