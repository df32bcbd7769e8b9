SELECT category, nav_date, count(*) AS n_funds,
    count(*) FILTER (growth > 0) AS n_up, count(*) FILTER (growth < 0) AS n_down,
    avg(growth) AS mean_growth,
    1000 * product(1 + avg(growth)) OVER (PARTITION BY category ORDER BY nav_date) AS index_level
FROM $price_points
WHERE growth IS NOT NULL
GROUP BY category, nav_date
