WITH runs AS (
    SELECT *, point_no - row_number()
        OVER (PARTITION BY category, fund, net_worth, acc_worth ORDER BY nav_date) AS run
    FROM $price_points
)
SELECT category, fund, min(nav_date) AS start_date, max(nav_date) AS end_date,
    count(*) AS n_points, net_worth, bool_or(nav_date = last_date) AS ongoing
FROM runs
GROUP BY category, fund, net_worth, acc_worth, run
HAVING n_points >= 5
