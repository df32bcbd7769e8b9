WITH paired AS (
    SELECT *, avg(growth) OVER (
        PARTITION BY category, nav_date ORDER BY fund
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS others_mean
    FROM $price_points
    WHERE growth IS NOT NULL
)
SELECT category, fund, count(*) AS n_days,
    if(min(others_mean) < max(others_mean), regr_slope(growth, others_mean), NULL) AS beta,
    if(beta IS NULL, NULL, regr_intercept(growth, others_mean)) AS alpha,
    if(beta IS NULL OR min(growth) = max(growth), NULL, corr(growth, others_mean)) AS correlation,
    stddev_samp(growth - others_mean) AS tracking_error
FROM paired
WHERE others_mean IS NOT NULL
GROUP BY category, fund
HAVING n_days >= 60
