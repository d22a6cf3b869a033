-- One row per occurrence of a skill in a posting.
-- uses: load_postings
SELECT posting_id, trim(regexp_replace(piece, '[' || :spaces || ']+', ' ', 'g')) AS skill
FROM (SELECT posting_id, unnest(regexp_split_to_array(lower(skills), '[,;/|\n]')) AS piece FROM load_postings)
WHERE length(skill) BETWEEN 3 AND 39
    AND skill NOT IN ('not specified', 'nan', 'remote', 'experience', 'years', 'engineer')
