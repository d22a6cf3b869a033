-- One row per posting and distinct skill.
-- uses: load_postings, skill_mentions
SELECT * FROM load_postings JOIN (SELECT DISTINCT * FROM skill_mentions) USING (posting_id)
