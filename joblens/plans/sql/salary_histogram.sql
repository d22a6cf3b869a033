-- uses: load_postings
WITH bands AS (SELECT specialty, unnest(range(0, 500001, 25000)) AS band_from FROM load_postings GROUP BY specialty)
SELECT b.specialty, band_from, count(posting_id) AS postings,
    sum(count(posting_id)) OVER (PARTITION BY b.specialty ORDER BY band_from)
        / sum(count(posting_id)) OVER (PARTITION BY b.specialty) AS cumulative_share
FROM bands AS b LEFT JOIN load_postings AS p
    ON b.specialty = p.specialty
    AND (salary_mid >= band_from OR band_from = 0) AND (salary_mid < band_from + 25000 OR band_from = 500000)
GROUP BY b.specialty, band_from
