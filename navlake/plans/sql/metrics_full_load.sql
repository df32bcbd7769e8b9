WITH nav AS $stored_nav
SELECT * FROM $active_metrics
