-- uses: selection_reports
SELECT * FROM selection_reports WHERE selection <> 'everything'
