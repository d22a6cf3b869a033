-- uses: first_per_url
SELECT * FROM first_per_url
QUALIFY row_number() OVER (PARTITION BY title, company ORDER BY source_rank, row_id) = 1
