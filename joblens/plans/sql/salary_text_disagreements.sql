-- uses: salary_figures
SELECT row_id, salary_text, from_bounds, from_text, from_text / from_bounds AS ratio
FROM board_listings JOIN salary_figures USING (row_id)
WHERE source = 'board' AND salary_text IS NOT NULL
    AND 10 * abs(from_text - from_bounds) > least(from_text, from_bounds)
