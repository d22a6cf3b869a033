-- uses: load_postings
WITH rules (priority, label, pattern) AS (:built_in_rules), folded AS (
    SELECT specialty, count(*) AS postings, trim(regexp_replace(
        translate(lower(concat_ws(' ', title, skills)), '‑–—', '---'), '[,;/|' || :spaces || ']+', ' ', 'g'
    )) AS text
    FROM load_postings
    WHERE specialty IN (SELECT label FROM rules)
    GROUP BY ALL
), matched AS (
    SELECT specialty, text, postings, first(label ORDER BY priority, label) AS found
    FROM folded LEFT JOIN rules ON length(text) >= 2 AND contains(' ' || text || ' ', pattern)
    GROUP BY ALL
), moves AS (
    SELECT specialty, found, sum(postings) AS moved FROM matched GROUP BY ALL
)
SELECT specialty, sum(moved)::BIGINT AS postings, sum(if(found = specialty, moved, 0))::BIGINT AS agreeing,
    sum(if(found IS NULL, 0, moved)) / sum(moved) AS labelled_share,
    agreeing / postings AS recall,
    agreeing / any_value(given) AS precision,
    first(found ORDER BY moved DESC, found) FILTER (found <> specialty) AS mistaken_for
FROM moves LEFT JOIN (SELECT found AS specialty, sum(moved) AS given FROM moves GROUP BY found) USING (specialty)
GROUP BY specialty
