-- uses: salary_figures
SELECT source, row_id, coalesce(from_bounds, from_text) AS salary_mid,
    CASE WHEN from_bounds IS NOT NULL THEN 'bounds' WHEN from_text IS NOT NULL THEN 'text' ELSE 'none' END AS basis
FROM salary_figures
