WITH chosen AS (
    SELECT *, DATE '2015-01-01' AS watermark FROM $listed_series JOIN $newest_files USING (fund)
)
SELECT * EXCLUDE (file_id) FROM $rows_after_watermark
