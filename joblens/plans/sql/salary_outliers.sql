-- uses: eligible_listings
SELECT source, row_id, specialty, salary_mid, cutoff FROM eligible_listings WHERE salary_mid > cutoff
