-- Both salary figures of every listing.
-- uses: conform_sources
WITH numbered AS (
    SELECT *, [
        translate(run, :spaces, '')::DOUBLE FOR run IN regexp_extract_all(salary_text, '[0-9][0-9' || :spaces || ']*')
    ] AS numbers
    FROM conform_sources
), tiered AS (
    SELECT *, [
        n FOR n IN numbers IF n >= if(list_max(numbers) >= 1000, 1000, 100) AND n NOT BETWEEN 1900 AND 2030
    ] AS amounts
    FROM numbered
)
SELECT source, row_id,
    list_avg([bound FOR bound IN [salary_min, salary_max] IF bound > 0]) AS from_bounds,
    (list_min(amounts) + list_max(amounts)) / 2 AS from_text
FROM tiered
