-- The current prices with their growth: 0 on a first row, null where it is undefined.
SELECT *, lag(nav_date) OVER by_date AS previous_date,
    CASE WHEN row_number() OVER by_date = 1 THEN 0
        ELSE (acc_worth - lag(acc_worth) OVER by_date) / nullif(lag(net_worth) OVER by_date, 0)
    END AS growth
FROM $current_prices
WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
