-- uses: load_postings
SELECT count(*) AS postings, median(salary_mid) AS median_salary,
    count(DISTINCT specialty) AS specialties, count(DISTINCT loc_en) AS locations
FROM load_postings
