-- uses: combined_skills, rule_matches
SELECT source, row_id, skills, coalesce(first(label ORDER BY priority, label), 'Other') AS specialty
FROM combined_skills LEFT JOIN rule_matches USING (source, row_id)
GROUP BY ALL
