-- uses: upsert_by_link
WITH stored AS (
    SELECT * FROM board_listings QUALIFY row_number() OVER (PARTITION BY link ORDER BY row_id DESC) = 1
), compared AS (
    SELECT after.link, if(before.row_id IS NULL, 'insert', 'update') AS change, after.batch_id,
        concat_ws(
            ',',
            if(before.title IS DISTINCT FROM after.title, 'title', NULL),
            if(before.company IS DISTINCT FROM after.company, 'company', NULL),
            if(before.salary_min IS DISTINCT FROM after.salary_min, 'salary_min', NULL),
            if(before.salary_max IS DISTINCT FROM after.salary_max, 'salary_max', NULL),
            if(before.region IS DISTINCT FROM after.region, 'region', NULL),
            if(before.skills_req IS DISTINCT FROM after.skills_req, 'skills_req', NULL),
            if(before.salary_text IS DISTINCT FROM after.salary_text, 'salary_text', NULL)
        ) AS changed_columns,
        after.title, before.salary_min AS old_salary_min, before.salary_max AS old_salary_max,
        after.salary_min AS new_salary_min, after.salary_max AS new_salary_max
    FROM upsert_by_link AS after LEFT JOIN stored AS before ON before.link IS NOT DISTINCT FROM after.link
)
SELECT * FROM compared WHERE change = 'insert' OR changed_columns <> ''
