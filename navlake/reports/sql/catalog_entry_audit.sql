SELECT file_id, entry_no, fund, fund_name, type_label,
    CASE WHEN entry_no = -1 THEN 'unreadable_file'
        WHEN fund IS NULL OR fund_name IS NULL OR type_label IS NULL THEN 'missing_field'
        WHEN type_label NOT IN (SELECT type_label FROM fund_types) THEN 'unknown_type'
        WHEN contains(fund_name, '后端') THEN 'back_end'
        WHEN row_number() OVER same_entry > 1 THEN 'repeat'
        ELSE 'kept' END AS verdict
FROM $decoded_entries
WINDOW same_entry AS (
    PARTITION BY fetched_on, fund, fund_name, type_label ORDER BY file_id, entry_no
)
