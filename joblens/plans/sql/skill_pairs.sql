-- uses: posting_skills
WITH counted AS (SELECT posting_id, skill, count(*) OVER (PARTITION BY skill) AS postings FROM posting_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together, a.postings AS postings_a, b.postings AS postings_b,
    count(*) * (SELECT count(DISTINCT posting_id) FROM counted) / (a.postings * b.postings) AS lift
FROM counted AS a JOIN counted AS b ON a.posting_id = b.posting_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings
HAVING count(*) >= 5
