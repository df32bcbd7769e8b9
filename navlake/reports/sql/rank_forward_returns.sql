WITH points AS $point_returns, ranked AS (
    SELECT *,
        ceil(5 * count(*) OVER (alike ORDER BY ret_366d) / count(*) OVER alike)::INT AS quintile
    FROM points
    WHERE is_ranking_day AND nav_date + 90 <= category_latest AND ret_366d IS NOT NULL
    WINDOW alike AS (PARTITION BY category, nav_date)
)
SELECT ranked.category, ranked.nav_date, quintile, count(*) AS n_funds,
    avg(ranked.ret_366d) AS mean_past,
    avg((later.acc_worth - ranked.acc_worth) / ranked.acc_worth) AS mean_forward
FROM ranked ASOF JOIN points later ON later.category = ranked.category
    AND later.fund = ranked.fund AND ranked.nav_date + 90 >= later.nav_date
GROUP BY ALL
