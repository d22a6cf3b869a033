-- uses: load_postings
WITH levelled AS (
    SELECT specialty, salary_mid, median(salary_mid) OVER (PARTITION BY specialty) AS overall,
        regexp_extract_all(lower(title), '[\pL0-9]+') AS words,
        CASE
            WHEN words && ['lead', 'ведущий'] THEN 'lead'
            WHEN words && ['senior', 'старший'] THEN 'senior'
            WHEN words && ['middle'] THEN 'middle'
            WHEN words && ['junior', 'младший'] THEN 'junior'
            WHEN words && ['trainee', 'стажёр', 'стажер'] THEN 'trainee'
            ELSE 'unmarked'
        END AS level
    FROM load_postings
)
SELECT specialty, level, count(*) AS postings, quantile_cont(salary_mid, 0.25) AS q1,
    median(salary_mid) AS median_salary, quantile_cont(salary_mid, 0.75) AS q3,
    median_salary / nullif(overall, 0) AS to_specialty_median
FROM levelled
GROUP BY specialty, level, overall
