-- uses: load_postings
SELECT posting_id, specialty, loc_en, salary_mid, count(*) OVER market AS peers,
    median(salary_mid) OVER market AS peer_median, cume_dist() OVER (market ORDER BY salary_mid) AS pay_rank
FROM load_postings
WINDOW market AS (PARTITION BY specialty, loc_en)
