-- uses: salary_box_by_specialty
SELECT specialty, place, postings FROM salary_box_by_specialty
