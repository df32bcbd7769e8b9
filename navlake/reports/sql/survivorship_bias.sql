WITH ranked AS (
    SELECT *, last_date = category_latest AS survives,
        cume_dist() OVER (PARTITION BY category, nav_date, survives ORDER BY ret_366d)
            - cume_dist() OVER (PARTITION BY category, nav_date ORDER BY ret_366d) AS shift
    FROM $point_returns
    WHERE ret_366d IS NOT NULL
)
SELECT category, nav_date, count(*) AS n_all, avg(ret_366d) AS mean_all,
    count(*) FILTER (survives) AS n_survivors, avg(ret_366d) FILTER (survives) AS mean_survivors,
    max(abs(shift)) FILTER (survives) AS max_pct_shift
FROM ranked
GROUP BY ALL
