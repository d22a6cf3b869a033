-- uses: salary_box_by_location
SELECT loc_en, place, postings FROM salary_box_by_location
