WITH arrivals AS (
    SELECT *, true AS is_stored FROM board_listings UNION ALL BY NAME SELECT *, false AS is_stored FROM board_batches
)
SELECT link, title, company, salary_min, salary_max, region, skills_req, salary_text, batch_id,
    CASE
        WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY link) THEN 'replaced' ELSE 'inserted'
    END AS action
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY link ORDER BY is_stored, batch_id DESC, row_id DESC) = 1
