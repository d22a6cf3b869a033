-- uses: salary_box_by_location
SELECT loc_en, place, postings, median FROM salary_box_by_location
