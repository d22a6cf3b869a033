-- uses: rule_matches, classify_specialty
WITH hits AS (
    SELECT *, label = specialty AS wins, count(*) OVER (PARTITION BY source, row_id, label) = 1 AS alone
    FROM rule_matches JOIN classify_specialty USING (source, row_id)
)
SELECT priority, label, pattern, count(row_id) AS matched,
    count(*) FILTER (wins) AS winning, count(*) FILTER (wins AND alone) AS decisive
FROM (SELECT DISTINCT * FROM specialty_rules) LEFT JOIN hits USING (priority, label, pattern)
GROUP BY ALL
