-- One row per listing and distinct rule that matches its title and skills.
-- uses: combined_skills
WITH folded AS (
    SELECT source, row_id, trim(regexp_replace(
        translate(lower(concat_ws(' ', title, skills)), '‑–—', '---'), '[,;/|' || :spaces || ']+', ' ', 'g'
    )) AS text
    FROM combined_skills
)
SELECT DISTINCT source, row_id, priority, label, pattern
FROM folded JOIN specialty_rules ON length(text) >= 2 AND contains(' ' || text || ' ', pattern)
