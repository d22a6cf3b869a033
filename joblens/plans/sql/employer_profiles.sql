-- uses: employer_postings
SELECT employer, count(*) AS postings, count(*) / sum(count(*)) OVER () AS market_share,
    count(DISTINCT url) AS vacancies, count(DISTINCT loc_en) AS locations,
    first(specialty ORDER BY in_specialty DESC, specialty) AS top_specialty, median(salary_mid) AS median_salary,
    min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY employer, specialty) AS in_specialty FROM employer_postings)
GROUP BY employer
