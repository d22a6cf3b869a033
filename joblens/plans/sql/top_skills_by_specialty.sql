-- uses: load_postings, skill_mentions
WITH sized AS (SELECT posting_id, specialty, count(*) OVER (PARTITION BY specialty) AS total FROM load_postings)
SELECT specialty, skill, row_number() OVER (PARTITION BY specialty ORDER BY count(*) DESC, skill)::INT AS place,
    count(*) AS mentions, count(DISTINCT posting_id) / total AS posting_share
FROM sized JOIN skill_mentions USING (posting_id)
GROUP BY specialty, skill, total
QUALIFY place <= 15
