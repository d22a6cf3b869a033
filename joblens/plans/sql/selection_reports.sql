-- The dashboard for all postings and for each saved selection.
-- uses: load_postings, skill_mentions
WITH selected AS (
    SELECT 'everything' AS selection, * FROM load_postings
    UNION ALL
    SELECT 'data_roles', * FROM load_postings
    WHERE specialty IN ('Data Science / ML', 'Data Engineer', 'Data Analyst / BI')
        AND salary_mid BETWEEN 100000 AND 400000
    UNION ALL
    SELECT 'low_pay', * FROM load_postings WHERE salary_mid BETWEEN 0 AND 80000
    UNION ALL
    SELECT 'other_only', * FROM load_postings WHERE specialty = 'Other' AND salary_mid BETWEEN 0 AND 1000000
), items AS (
    SELECT selection, 'location' AS kind, loc_en AS item, salary_mid FROM selected
    UNION ALL
    SELECT selection, 'specialty', specialty, salary_mid FROM selected
    UNION ALL
    SELECT selection, 'skill', skill, NULL FROM selected JOIN skill_mentions USING (posting_id)
), ranked AS (
    SELECT selection, kind, item, count(*) AS n, quantile_cont(salary_mid, [0, 0.25, 0.5, 0.75, 1]) AS box,
        row_number() OVER (PARTITION BY selection, kind ORDER BY count(*) DESC, item)::INT AS by_count,
        row_number() OVER (PARTITION BY selection, kind ORDER BY median(salary_mid) DESC, item)::INT AS by_median
    FROM items
    GROUP BY selection, kind, item
)
SELECT selection, 'summary' AS section, 'all' AS item,
    unnest(['rows', 'median', 'specialties', 'locations']) AS metric, 1 AS place,
    unnest([count(posting_id), median(salary_mid), count(DISTINCT specialty), count(DISTINCT loc_en)]) AS value
FROM (SELECT unnest(['everything', 'data_roles', 'low_pay', 'other_only']) AS selection)
LEFT JOIN selected USING (selection)
GROUP BY selection
UNION ALL
SELECT selection, 'top_locations', item, 'count', by_count, n FROM ranked WHERE kind = 'location' AND by_count <= 12
UNION ALL
SELECT selection, 'top_specialties', item, 'count', by_count, n FROM ranked WHERE kind = 'specialty' AND by_count <= 12
UNION ALL
SELECT selection, 'top_skills', item, 'count', by_count, n FROM ranked WHERE kind = 'skill' AND by_count <= 15
UNION ALL
SELECT selection, 'location_medians', item, 'median', by_count, box[3]
FROM ranked WHERE kind = 'location' AND by_count <= 12
UNION ALL
SELECT selection, 'specialty_medians', item, 'median', by_median, box[3]
FROM ranked WHERE kind = 'specialty' AND by_median <= 12
UNION ALL
SELECT selection, kind || '_box', item, unnest(['min', 'q1', 'median', 'q3', 'max']), by_count, unnest(box)
FROM ranked WHERE kind <> 'skill' AND by_count <= 12
