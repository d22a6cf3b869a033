-- uses: load_postings
SELECT date_trunc('week', make_timestamp(epoch_us(collected_at)))::DATE AS week_start, specialty, count(*) AS postings,
    avg(salary_mid) AS mean_salary, min(salary_mid) AS min_salary, max(salary_mid) AS max_salary
FROM load_postings
WHERE collected_at IS NOT NULL
GROUP BY ALL
