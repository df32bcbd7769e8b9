WITH nav AS $stored_nav
SELECT category, fund, nav_date, COLUMNS('ret_') FROM $calendar_metrics
