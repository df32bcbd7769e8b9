SELECT category, fund, nav_date, previous_date,
    (nav_date - previous_date)::INTEGER AS gap_days, growth
FROM $stored_nav
