-- Each fund's latest price file, decoded.
SELECT * FROM $decoded_files
QUALIFY row_number() OVER (PARTITION BY fund ORDER BY fetched_at DESC, file_id DESC) = 1
