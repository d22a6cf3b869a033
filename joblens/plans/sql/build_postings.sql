-- uses: first_per_name
SELECT * EXCLUDE (source_rank, row_id) FROM first_per_name
