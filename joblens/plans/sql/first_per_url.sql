-- uses: eligible_listings
SELECT * EXCLUDE (cutoff) FROM eligible_listings
WHERE salary_mid <= cutoff
QUALIFY row_number() OVER (PARTITION BY url ORDER BY source_rank, row_id) = 1
