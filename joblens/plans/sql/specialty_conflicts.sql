-- uses: rule_matches, classify_specialty
WITH candidates AS (
    SELECT DISTINCT source, row_id, specialty AS winner, label AS loser
    FROM rule_matches JOIN classify_specialty USING (source, row_id)
)
SELECT winner, loser, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY loser) AS loser_share
FROM candidates
GROUP BY winner, loser
QUALIFY winner <> loser
