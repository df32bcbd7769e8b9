-- The last appended row of each series and day.
SELECT category, fund, nav_date, net_worth, acc_worth
FROM nav_history
QUALIFY row_number() OVER (PARTITION BY category, fund, nav_date ORDER BY row_id DESC) = 1
