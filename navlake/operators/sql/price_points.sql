-- The current prices above zero. A series' first point has no growth.
SELECT *, (acc_worth - lag(acc_worth) OVER by_date) / lag(net_worth) OVER by_date AS growth,
    row_number() OVER by_date AS point_no,
    min(nav_date) OVER (PARTITION BY category, fund) AS first_date,
    max(nav_date) OVER (PARTITION BY category, fund) AS last_date,
    max(nav_date) OVER (PARTITION BY category) AS category_latest,
    nav_date = max(nav_date) OVER (PARTITION BY category, last_day(nav_date)) AS is_ranking_day
FROM $current_prices
WHERE net_worth > 0 AND acc_worth > 0
WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
