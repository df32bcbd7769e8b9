WITH nav AS $stored_nav
SELECT category, fund, nav_date, COLUMNS('pos_') FROM $calendar_metrics
