-- The postings that name an employer.
-- uses: load_postings
SELECT *, array_to_string([
    word FOR word IN regexp_extract_all(lower(company), '[\pL0-9]+') IF word NOT IN ('ооо', 'ао', 'llc', 'inc', 'ltd')
], ' ') AS employer
FROM load_postings
WHERE employer NOT IN ('', 'unknown', 'not specified')
