WITH nav AS $stored_nav
SELECT category, fund, nav_date AS cal_date, observed, worth AS acc_worth, day_growth AS growth
FROM $calendar_days
