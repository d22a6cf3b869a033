-- Every listing with its verdict and the columns of a posting.
-- uses: conform_sources, validate_listings, estimate_salaries, classify_specialty
SELECT source_rank, row_id, verdict, v.url, source, v.title,
    coalesce(nullif(trim(company, :spaces), ''), 'Unknown') AS company,
    if(lower(trim(location, :spaces)) NOT IN ('', 'nan', 'none'), trim(location, :spaces), 'Unknown') AS location,
    salary_min, salary_max, salary_mid, salary_text, s.skills, specialty,
    try_cast(regexp_extract(published_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS published_at
FROM conform_sources
JOIN validate_listings AS v USING (source, row_id)
JOIN estimate_salaries USING (source, row_id)
JOIN classify_specialty AS s USING (source, row_id)
