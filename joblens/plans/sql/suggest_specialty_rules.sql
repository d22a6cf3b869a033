-- uses: posting_skills
WITH telling AS (
    SELECT skill, specialty, (sum(count(*)) OVER (PARTITION BY skill))::BIGINT AS postings, count(*) AS agreeing
    FROM posting_skills
    WHERE specialty <> 'Unknown'
    GROUP BY skill, specialty
    QUALIFY postings >= 10 AND 5 * agreeing >= 4 * postings
)
SELECT *, agreeing / postings AS confidence
FROM telling ANTI JOIN specialty_rules ON contains(' ' || translate(skill, '‑–—', '---') || ' ', pattern)
