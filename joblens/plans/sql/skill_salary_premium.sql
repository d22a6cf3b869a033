-- uses: load_postings, posting_skills
WITH usual AS (SELECT specialty, median(salary_mid) AS usual_pay FROM load_postings WHERE salary_mid > 0 GROUP BY ALL)
SELECT skill, count(*) AS postings, median(salary_mid) AS median_salary, median(salary_mid / usual_pay) AS premium
FROM posting_skills JOIN usual USING (specialty)
WHERE salary_mid > 0
GROUP BY skill
HAVING count(*) >= 10
