-- uses: build_postings
SELECT specialty, row_number() OVER (ORDER BY median(salary_mid) DESC, specialty)::INT AS place,
    count(*) AS postings, median(salary_mid) AS median_salary
FROM build_postings
GROUP BY specialty
QUALIFY place <= 12
