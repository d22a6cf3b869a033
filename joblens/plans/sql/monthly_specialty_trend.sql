-- uses: load_postings
WITH dated AS (
    SELECT *, date_trunc('month', coalesce(published_at, make_timestamp(epoch_us(collected_at))::DATE))::DATE AS month
    FROM load_postings
    WHERE month IS NOT NULL
), grid AS (
    SELECT specialty,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS month
    FROM (SELECT DISTINCT specialty FROM dated)
), cells AS (
    SELECT specialty, month, count(posting_id) AS postings, median(salary_mid) AS median_salary
    FROM grid LEFT JOIN dated USING (specialty, month)
    GROUP BY ALL
)
SELECT specialty, month, postings, postings / nullif(sum(postings) OVER (PARTITION BY month), 0) AS month_share,
    median_salary,
    median_salary / nullif(lag(median_salary) OVER (PARTITION BY specialty ORDER BY month), 0) AS salary_growth
FROM cells
