-- uses: eligible_listings, first_per_url, first_per_name
SELECT e.source, e.row_id, e.url,
    if(e.source = u.source AND e.row_id = u.row_id, 'title_company', 'url') AS reason,
    k.source AS kept_source, k.row_id AS kept_row_id, k.url AS kept_url
FROM eligible_listings AS e
JOIN first_per_url AS u ON e.url = u.url
JOIN first_per_name AS k ON u.title = k.title AND u.company = k.company
WHERE e.salary_mid <= e.cutoff AND (e.source <> k.source OR e.row_id <> k.row_id)
