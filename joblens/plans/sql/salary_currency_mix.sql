-- uses: load_postings
WITH marked AS (
    SELECT coalesce(source, 'Unknown') AS source, salary_mid,
        CASE
            WHEN regexp_matches(lower(salary_text), '₽|руб') THEN 'RUB'
            WHEN regexp_matches(lower(salary_text), '\$|usd') THEN 'USD'
            WHEN regexp_matches(lower(salary_text), '€|eur') THEN 'EUR'
            ELSE 'unmarked'
        END AS currency
    FROM load_postings
)
SELECT source, currency, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY source) AS source_share,
    median(salary_mid) AS median_salary
FROM marked
GROUP BY source, currency
