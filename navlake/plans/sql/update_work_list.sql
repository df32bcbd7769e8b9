WITH known AS (
    SELECT category, fund, bool_or(nav_date IS NULL) AS listed, count(nav_date) > 0 AS "stored",
        coalesce(max(nav_date), DATE '2015-01-01') AS watermark
    FROM (FROM $listed_series UNION ALL BY NAME SELECT category, fund, nav_date FROM nav_history)
    GROUP BY category, fund
)
SELECT known.*, file_id, header_date,
    CASE WHEN file_id IS NULL THEN 'no_file'
        WHEN header_date IS NULL THEN 'no_header'
        WHEN header_date < watermark + 2 THEN 'waiting'
        ELSE 'fresh' END AS status
FROM known LEFT JOIN $newest_files USING (fund)
