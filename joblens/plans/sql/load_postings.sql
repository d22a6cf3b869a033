WITH repaired AS (
    SELECT * REPLACE (
        if(lower(trim(specialty, :spaces)) NOT IN ('', 'nan'), trim(specialty, :spaces), 'Unknown') AS specialty,
        if(lower(trim(location, :spaces)) NOT IN ('', 'nan', 'none'), trim(location, :spaces), 'Unknown') AS location,
        if(
            isfinite(salary_mid), salary_mid,
            list_avg([bound FOR bound IN [salary_min, salary_max] IF bound > 0 AND isfinite(bound)])
        ) AS salary_mid
    )
    FROM posting_archive
)
SELECT posting_id, source, title, company, location, coalesce(loc_en, location) AS loc_en, specialty, salary_mid,
    salary_text, skills, published_at, url, collected_at
FROM repaired LEFT JOIN location_names USING (location)
WHERE salary_mid IS NOT NULL
