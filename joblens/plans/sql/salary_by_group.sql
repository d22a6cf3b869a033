-- uses: load_postings
SELECT ['both', 'specialty', 'location', 'none'][grouping(p.specialty, p.loc_en) + 1] AS grouped_by,
    coalesce(p.specialty, '*') AS specialty, coalesce(p.loc_en, '*') AS loc_en,
    count(*) AS postings, median(salary_mid) AS median_salary
FROM load_postings AS p
GROUP BY CUBE (p.specialty, p.loc_en)
HAVING count(*) > 0
