WITH nav AS $stored_nav
SELECT category, fund, nav_date, COLUMNS('var_') FROM $calendar_metrics
