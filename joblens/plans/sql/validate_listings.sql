-- uses: conform_sources
WITH repaired AS (
    SELECT * REPLACE (
        trim(title, :spaces) AS title,
        regexp_replace(
            trim(coalesce(url, ''), :spaces),
            '^https?://(?:www\.)?anchor\.example(https://[^' || :spaces || ']+)$', '\1', 'i'
        ) AS url
    )
    FROM conform_sources
)
SELECT source, row_id, url, title,
    CASE
        WHEN NOT starts_with(url, 'http') OR length(url) <= 12 THEN 'bad_url'
        WHEN title IS NULL OR length(title) < 5 THEN 'short_title'
        WHEN salary_min > 0 OR salary_max > 0 THEN 'ok'
        WHEN regexp_matches(translate(salary_text, :spaces, ''), '[0-9]{4}')
            AND NOT regexp_matches(lower(salary_text), 'not specified|по договор[её]нности|не[' || :spaces || ']*указ')
            THEN 'ok'
        ELSE 'no_salary'
    END AS verdict
FROM repaired
