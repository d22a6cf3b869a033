-- uses: conform_sources
WITH folded AS (
    SELECT source, row_id, trim(regexp_replace(lower(title), '[' || :spaces || ']+', ' ', 'g')) AS text
    FROM conform_sources
), matched AS (
    SELECT source, row_id, first(label ORDER BY priority, label) AS label
    FROM folded JOIN specialty_rules ON length(text) >= 2 AND contains(' ' || text || ' ', pattern)
    GROUP BY ALL
)
SELECT source, row_id, coalesce(label, 'Other') AS specialty FROM folded LEFT JOIN matched USING (source, row_id)
