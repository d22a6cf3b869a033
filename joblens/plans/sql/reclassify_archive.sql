-- uses: load_postings
WITH folded AS (
    SELECT posting_id, specialty AS old_specialty, trim(regexp_replace(
        translate(lower(concat_ws(' ', title, skills)), '‑–—', '---'), '[,;/|' || :spaces || ']+', ' ', 'g'
    )) AS text
    FROM load_postings
), matched AS (
    SELECT posting_id, first(label ORDER BY priority, label) AS label
    FROM folded JOIN specialty_rules ON length(text) >= 2 AND contains(' ' || text || ' ', pattern)
    GROUP BY posting_id
)
SELECT old_specialty, coalesce(label, 'Other') AS new_specialty, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY old_specialty) AS share_of_old
FROM folded LEFT JOIN matched USING (posting_id)
GROUP BY old_specialty, new_specialty
