-- Each fund's latest price file that has no defect.
SELECT * FROM $decoded_files
WHERE defect IS NULL
QUALIFY row_number() OVER (PARTITION BY fund ORDER BY fetched_at DESC, file_id DESC) = 1
