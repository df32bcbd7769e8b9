WITH loads AS (
    SELECT *, strftime(nav_date, '%Y-%m') AS month_text,
        min(loaded_at::DATE) OVER (PARTITION BY category, fund, nav_date) - nav_date AS delay
    FROM nav_history
)
SELECT coalesce(loads.category, 'all') AS category, coalesce(month_text, 'all') AS nav_month,
    count(*) AS n_rows, count(DISTINCT fund) AS n_funds,
    count(DISTINCT (category, fund, nav_date)) AS n_keys,
    count(*) FILTER ((net_worth > 0) IS NOT TRUE) AS n_bad_net,
    count(*) - count(acc_worth) AS n_null_acc,
    count(DISTINCT (category, fund, nav_date)) FILTER (delay > 3) AS n_late,
    max(delay)::INTEGER AS max_delay
FROM loads
GROUP BY CUBE (loads.category, month_text)
HAVING n_rows > 0
