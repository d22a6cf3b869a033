-- uses: employer_postings
SELECT company, employer, count(*) AS postings, count(*) OVER (PARTITION BY employer) AS spellings,
    first(company) OVER (PARTITION BY employer ORDER BY count(*) DESC, company) AS main_spelling
FROM employer_postings
GROUP BY company, employer
