-- uses: selection_reports
SELECT * EXCLUDE (selection) FROM selection_reports WHERE selection = 'everything'
