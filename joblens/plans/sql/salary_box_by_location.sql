-- uses: load_postings
SELECT loc_en, row_number() OVER (ORDER BY count(*) DESC, loc_en)::INT AS place, count(*) AS postings,
    min(salary_mid) AS min, quantile_cont(salary_mid, 0.25) AS q1, median(salary_mid) AS median,
    quantile_cont(salary_mid, 0.75) AS q3, max(salary_mid) AS max
FROM load_postings
GROUP BY loc_en
QUALIFY place <= 12
