WITH leading_points AS (
    SELECT *, cume_dist() OVER (PARTITION BY category, nav_date ORDER BY ret_90d) AS pct
    FROM $point_returns
    WHERE ret_90d IS NOT NULL
    QUALIFY pct > 0.75
), runs AS (
    SELECT *, point_no - row_number() OVER (PARTITION BY category, fund ORDER BY nav_date) AS run
    FROM leading_points
)
SELECT category, fund, min(nav_date) AS start_date, max(nav_date) AS end_date, count(*) AS n_points,
    avg(pct) AS mean_pct, bool_or(nav_date = last_date) AS ongoing
FROM runs
GROUP BY category, fund, run
