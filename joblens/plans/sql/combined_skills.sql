-- uses: conform_sources
SELECT source, row_id, title, coalesce(array_to_string([
    trim(part, :spaces) FOR part IN [skills, requirements_text]
    IF lower(trim(part, :spaces)) NOT IN ('', 'nan', 'not specified', 'не указано', 'не указана')
], ' | '), '') AS skills
FROM conform_sources
