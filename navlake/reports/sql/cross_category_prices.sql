WITH funds AS (
    SELECT fund, count(DISTINCT category) AS n_categories FROM nav_history GROUP BY fund
), fund_days AS (
    SELECT fund, nav_date, count(*) AS copies, count(DISTINCT (net_worth, acc_worth)) > 1 AS differs
    FROM $current_prices GROUP BY ALL
)
SELECT fund, n_categories, count(*) AS n_dates,
    count(*) FILTER (copies < n_categories) AS n_incomplete,
    count(*) FILTER (differs) AS n_different, min(nav_date) FILTER (differs) AS first_different
FROM funds JOIN fund_days USING (fund)
WHERE n_categories > 1
GROUP BY ALL
