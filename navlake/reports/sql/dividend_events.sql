WITH payouts AS (
    SELECT category, fund, nav_date, lag(nav_date) OVER by_date AS previous_date,
        round(acc_worth - net_worth - lag(acc_worth - net_worth) OVER by_date, 4) AS payout,
        payout / lag(net_worth) OVER by_date AS payout_yield
    FROM $price_points
    WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
)
SELECT *, (row_number() OVER (PARTITION BY category, fund ORDER BY nav_date))::INTEGER AS event_no
FROM payouts
WHERE payout >= 0.0001
