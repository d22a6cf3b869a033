-- uses: conform_sources
WITH names AS (SELECT ['feed', 'remote', 'registry', 'board', 'card', 'anchor'] AS sources),
pairs AS (SELECT source, unnest(sources) AS other_source FROM (SELECT sources, unnest(sources) AS source FROM names)),
named AS (SELECT source, trim(title, :spaces) AS title, trim(company, :spaces) AS company FROM conform_sources),
vacancy AS (
    SELECT list(DISTINCT source) AS sources FROM named
    WHERE title NOT IN ('', 'Not specified') AND company NOT IN ('', 'Not specified')
    GROUP BY title, company
)
SELECT source, other_source, count(sources) AS vacancies,
    count(*) FILTER (list_contains(sources, other_source)) AS shared, shared / nullif(vacancies, 0) AS shared_share
FROM pairs LEFT JOIN (SELECT unnest(sources) AS source, sources FROM vacancy) USING (source)
WHERE source <> other_source
GROUP BY source, other_source
