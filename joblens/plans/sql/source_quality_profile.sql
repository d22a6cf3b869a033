-- uses: conform_sources
WITH cells AS (
    SELECT source, field, trim(raw, :spaces) AS value,
        lower(value) IN ('not specified', 'no link', 'nan', 'none', 'не указано', 'не указана') AS is_placeholder,
        value <> '' AND NOT is_placeholder AS is_filled
    FROM conform_sources UNPIVOT INCLUDE NULLS (
        raw FOR field IN (title, company, location, salary_text, skills, requirements_text, published_text, url)
    )
)
SELECT source, field, count(*) AS listings, count(*) FILTER (value IS NULL) AS nulls,
    count(*) FILTER (value = '') AS blanks, count(*) FILTER (is_placeholder) AS placeholders,
    count(*) FILTER (is_filled) AS filled, count(DISTINCT value) FILTER (is_filled) AS distinct_filled,
    (max(length(value)) FILTER (is_filled))::INT AS longest
FROM cells
GROUP BY ALL
