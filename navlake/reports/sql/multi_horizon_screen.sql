WITH today AS (FROM $point_returns WHERE nav_date = category_latest), shares AS (
    SELECT category, fund, metric,
        cume_dist() OVER (PARTITION BY category, metric ORDER BY amount) AS pct
    FROM today UNPIVOT (amount FOR metric IN (COLUMNS('ret_\d')))
)
SELECT category, fund,
    max(pct) FILTER (metric = 'ret_7d') AS pct_7d,
    max(pct) FILTER (metric = 'ret_30d') AS pct_30d,
    max(pct) FILTER (metric = 'ret_90d') AS pct_90d,
    max(pct) FILTER (metric = 'ret_180d') AS pct_180d,
    max(pct) FILTER (metric = 'ret_270d') AS pct_270d,
    max(pct) FILTER (metric = 'ret_366d') AS pct_366d,
    min(pct) AS worst_pct, count(*) FILTER (pct > 0.5) = 6 AS passes
FROM today LEFT JOIN shares USING (category, fund)
GROUP BY ALL
