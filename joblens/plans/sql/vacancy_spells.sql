-- uses: extract_posting_ids
WITH days AS (
    SELECT DISTINCT vacancy_id, make_timestamp(epoch_us(fetched_at))::DATE AS day
    FROM extract_posting_ids
    WHERE fetched_at IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY vacancy_id ORDER BY day) AS gap FROM days
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 14) OVER (PARTITION BY vacancy_id ORDER BY day) AS spell_no FROM gaps
)
SELECT vacancy_id, spell_no::INT AS spell_no, min(day) AS first_day, max(day) AS last_day,
    (last_day - first_day + 1)::INT AS days_listed, count(*)::INT AS days_seen
FROM numbered
GROUP BY vacancy_id, spell_no
