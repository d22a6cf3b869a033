-- The listings that the outlier cut-off is taken over, with that cut-off.
-- uses: assessed_listings
WITH eligible AS (
    SELECT * EXCLUDE (verdict) FROM assessed_listings
    WHERE verdict = 'ok' AND specialty <> 'Other' AND salary_mid IS NOT NULL
)
SELECT *, (SELECT quantile_cont(salary_mid, 0.995) FROM eligible) AS cutoff FROM eligible
