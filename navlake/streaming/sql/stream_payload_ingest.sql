WITH chosen AS (
    SELECT *, DATE '2015-01-01' AS watermark
    FROM $listed_series JOIN $newest_sound_files USING (fund)
)
SELECT * FROM $rows_after_watermark
