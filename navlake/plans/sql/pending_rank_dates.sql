WITH metrics AS (
    SELECT *, true AS was_ranked FROM $earlier_metrics
    UNION ALL
    SELECT *, false FROM $metrics_update
)
SELECT table_name, category, nav_date, count(*) AS n_measured,
    count(*) FILTER (was_ranked) AS n_ranked
FROM (
    SELECT 'variance_ranks' AS table_name, * FROM metrics
    UNION ALL
    SELECT 'return_ranks', * FROM metrics WHERE ret_7d IS NOT NULL
)
GROUP BY table_name, category, nav_date
HAVING n_measured > n_ranked
