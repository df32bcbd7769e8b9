WITH yearly AS (
    SELECT category, fund, year(nav_date)::INTEGER AS nav_year, count(*) AS n_days,
        avg(growth) AS mean_growth, stddev_samp(growth) AS volatility,
        if(min(growth) < max(growth), mean_growth / volatility, NULL) AS reward_to_risk,
        sqrt(avg(least(growth, 0) ** 2)) AS downside,
        list(growth ORDER BY growth)[:(n_days + 19) // 20] AS tail
    FROM $price_points
    WHERE growth IS NOT NULL
    GROUP BY category, fund, nav_year
)
SELECT * EXCLUDE (tail), tail[-1] AS value_at_risk, list_avg(tail) AS shortfall
FROM yearly
WHERE n_days >= 20
