SELECT category, fund, nav_date, product(1 + coalesce(growth, 0)) OVER by_date AS reinvested,
    1 + (acc_worth - first(acc_worth) OVER by_date) / first(net_worth) OVER by_date AS held
FROM $price_points
WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
