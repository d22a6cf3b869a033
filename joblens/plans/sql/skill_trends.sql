-- uses: load_postings, posting_skills
WITH periods AS (
    SELECT posting_id, make_timestamp(epoch_us(collected_at))::DATE AS day, day > max(day) OVER () - 90 AS is_recent
    FROM load_postings
    WHERE collected_at IS NOT NULL
), sized AS (
    SELECT *, count(*) FILTER (is_recent) OVER () AS all_recent, count(*) FILTER (NOT is_recent) OVER () AS all_earlier
    FROM periods
)
SELECT skill, count(*) FILTER (is_recent) AS recent_postings, count(*) FILTER (NOT is_recent) AS earlier_postings,
    recent_postings / all_recent AS recent_share, recent_share / (nullif(earlier_postings, 0) / all_earlier) AS growth
FROM sized JOIN posting_skills USING (posting_id)
GROUP BY skill, all_recent, all_earlier
HAVING count(*) >= 10
