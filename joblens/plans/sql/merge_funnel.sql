-- uses: assessed_listings, salary_outliers, duplicate_lineage
WITH stages AS (
    SELECT unnest(range(1, 9))::INT AS stage_no, unnest([
        'url', 'title', 'salary', 'specialty', 'outlier', 'midpoint', 'url_duplicate', 'title_company_duplicate'
    ]) AS stage
), grid AS (
    SELECT *, unnest(['feed', 'remote', 'registry', 'board', 'card', 'anchor', 'all']) AS source FROM stages
), fates AS (
    SELECT unnest([source, 'all']) AS source,
        CASE
            WHEN verdict = 'bad_url' THEN 1 WHEN verdict = 'short_title' THEN 2 WHEN verdict = 'no_salary' THEN 3
            WHEN a.specialty = 'Other' THEN 4 WHEN cutoff IS NOT NULL THEN 5 WHEN a.salary_mid IS NULL THEN 6
            WHEN reason = 'url' THEN 7 WHEN reason = 'title_company' THEN 8 ELSE 9
        END AS dropped_at
    FROM assessed_listings AS a
    LEFT JOIN salary_outliers USING (source, row_id)
    LEFT JOIN duplicate_lineage USING (source, row_id)
)
SELECT source, stage_no, stage,
    count(*) FILTER (dropped_at >= stage_no) AS rows_in, count(*) FILTER (dropped_at > stage_no) AS rows_out
FROM grid LEFT JOIN fates USING (source)
GROUP BY ALL
