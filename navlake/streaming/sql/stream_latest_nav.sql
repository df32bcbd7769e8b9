SELECT fund, nav_date, update_id, net_worth, acc_worth, lag(nav_date) OVER by_date AS previous_date,
    (acc_worth - lag(acc_worth) OVER by_date) / lag(net_worth) OVER by_date AS growth
FROM $winning_updates
WINDOW by_date AS (PARTITION BY fund ORDER BY nav_date)
QUALIFY lead(nav_date) OVER by_date IS NULL
