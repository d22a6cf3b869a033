-- uses: load_postings
SELECT DISTINCT loc_en, specialty, count(*) OVER pair AS postings,
    (count(*) OVER pair / count(*) OVER (PARTITION BY loc_en))
        / (count(*) OVER (PARTITION BY specialty) / count(*) OVER ()) AS concentration,
    median(salary_mid) OVER pair / nullif(median(salary_mid) OVER (PARTITION BY specialty), 0) AS pay_index
FROM load_postings
WINDOW pair AS (PARTITION BY loc_en, specialty)
QUALIFY postings >= 5
