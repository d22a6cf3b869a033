-- uses: load_postings
SELECT specialty, row_number() OVER (ORDER BY specialty)::INT AS choice_no,
    min(min(salary_mid)) OVER () AS salary_lo, max(max(salary_mid)) OVER () AS salary_hi
FROM load_postings
GROUP BY specialty
