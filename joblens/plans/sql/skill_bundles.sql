-- uses: posting_skills
WITH needed AS (SELECT greatest(5, count(DISTINCT posting_id) / 2000) FROM posting_skills),
common AS (
    SELECT posting_id, skill, salary_mid FROM posting_skills
    QUALIFY count(*) OVER (PARTITION BY skill) >= (FROM needed)
), triples AS (
    SELECT a.posting_id, a.salary_mid, concat_ws(', ', a.skill, b.skill, c.skill) AS bundle, c.skill AS last_skill
    FROM common AS a
    JOIN common AS b ON a.posting_id = b.posting_id AND a.skill < b.skill
    JOIN common AS c ON b.posting_id = c.posting_id AND b.skill < c.skill
), held AS (
    SELECT bundle, 3 AS size, salary_mid FROM triples
    UNION ALL
    SELECT bundle || ', ' || d.skill, 4, t.salary_mid
    FROM triples AS t JOIN common AS d ON t.posting_id = d.posting_id AND last_skill < d.skill
)
SELECT bundle, size, count(*) AS postings, median(salary_mid) AS median_salary
FROM held
GROUP BY bundle, size
HAVING count(*) >= (FROM needed)
