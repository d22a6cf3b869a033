-- uses: load_postings
WITH spellings AS (
    SELECT location, count(*) AS postings, regexp_split_to_array(
        trim(regexp_replace(strip_accents(location), '[' || :spaces || ']+', ' ', 'g')), '(?i);| or '
    ) AS parts
    FROM load_postings
    WHERE NOT regexp_matches(location, '\p{Cyrillic}')
    GROUP BY location
), parts AS (
    SELECT location, postings, trim(unnest(parts)) AS part, generate_subscripts(parts, 1) AS part_no FROM spellings
), places AS (
    SELECT *, regexp_matches(part, '(?i)^remote(\PL|$)') AS is_remote,
        if(is_remote, ltrim(part[7:], ' ,-('), part) AS rest,
        trim(regexp_replace(trim(regexp_extract(rest, '^[^,()]*')), ' [A-Z]{2}$', '')) AS written,
        if(lower(written) IN ('us', 'u.s.', 'united states'), 'USA', written) AS place,
        CASE WHEN NOT is_remote THEN place WHEN place = '' THEN 'Remote' ELSE 'Remote (' || place || ')' END AS reading
    FROM parts
), forms AS (
    SELECT location, postings, coalesce(string_agg(nullif(reading, ''), ' or ' ORDER BY part_no), 'Unknown') AS form
    FROM (SELECT location, postings, reading, min(part_no) AS part_no FROM places GROUP BY ALL)
    GROUP BY location, postings
)
SELECT location, postings,
    first_value(form) OVER (PARTITION BY lower(form) ORDER BY form_postings DESC, form) AS name,
    sum(postings) OVER (PARTITION BY lower(form))::BIGINT AS name_postings
FROM (SELECT *, sum(postings) OVER (PARTITION BY form) AS form_postings FROM forms)
