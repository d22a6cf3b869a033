-- uses: skill_mentions
SELECT skill, count(*) AS mentions, count(DISTINCT posting_id) AS postings FROM skill_mentions GROUP BY skill
