WITH ranked AS (
    SELECT category, fund, nav_date, [
        cume_dist() OVER (alike ORDER BY ret_90d), cume_dist() OVER (alike ORDER BY ret_q2),
        cume_dist() OVER (alike ORDER BY ret_q3), cume_dist() OVER (alike ORDER BY ret_q4)
    ] AS shares
    FROM $point_returns
    WHERE is_ranking_day AND ret_q4 IS NOT NULL
    WINDOW alike AS (PARTITION BY category, nav_date)
)
SELECT category, fund, nav_date, list_min(shares) AS worst_pct, list_avg(shares) AS mean_pct,
    len([pct FOR pct IN shares IF pct > 0.5])::INTEGER AS good_quarters
FROM ranked
