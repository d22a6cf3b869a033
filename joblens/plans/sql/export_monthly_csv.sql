-- uses: load_postings
SELECT coalesce(strftime(make_timestamp(epoch_us(collected_at)), '%Y-%m'), 'undated') AS month,
    count(*) AS postings, sum(salary_mid) AS salary_sum, min(posting_id) AS first_id, max(posting_id) AS last_id
FROM load_postings
GROUP BY ALL
