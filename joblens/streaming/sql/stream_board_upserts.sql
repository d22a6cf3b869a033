-- uses: upsert_by_link
SELECT * FROM upsert_by_link
