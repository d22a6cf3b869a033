-- uses: conform_sources, classify_specialty
WITH words AS (
    SELECT specialty, unnest(list_distinct(regexp_extract_all(lower(title), '[\pL0-9]{3,}'))) AS word
    FROM conform_sources JOIN classify_specialty USING (source, row_id)
)
SELECT word, count(*) FILTER (specialty = 'Other') AS unclassified, count(*) AS listings,
    unclassified / listings AS unclassified_share
FROM words
GROUP BY word
HAVING unclassified >= 3
