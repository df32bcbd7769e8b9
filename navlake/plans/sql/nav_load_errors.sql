SELECT category, fund, file_id, if(file_id IS NULL, 'no_file', defect) AS reason
FROM $listed_series LEFT JOIN $newest_files USING (fund)
WHERE reason IS NOT NULL
