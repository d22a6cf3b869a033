-- uses: employer_postings
WITH titles AS (
    SELECT *, list_distinct(regexp_extract_all(lower(title), '[\pL0-9]+')) AS words
    FROM (SELECT DISTINCT employer, title FROM employer_postings)
    WHERE len(words) > 0
)
SELECT a.employer, a.title AS title_a, b.title AS title_b,
    len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM titles AS a JOIN titles AS b ON a.employer = b.employer AND a.title < b.title
WHERE similarity >= 0.8
