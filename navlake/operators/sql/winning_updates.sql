-- The highest valid update of each fund and date.
SELECT * FROM $dated_updates
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY fund, nav_date ORDER BY update_id DESC) = 1
