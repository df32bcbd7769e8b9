WITH chosen AS (
    SELECT category, watermark, files.*
    FROM $update_work_list JOIN $newest_files files USING (fund)
    WHERE status = 'fresh'
)
SELECT * EXCLUDE (file_id) FROM $rows_after_watermark
