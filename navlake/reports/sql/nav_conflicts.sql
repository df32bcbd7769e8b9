SELECT category, fund, nav_date, count(*) AS n_rows,
    count(DISTINCT (net_worth, acc_worth)) AS n_versions, n_versions > 1 AS conflicting,
    first(net_worth ORDER BY row_id) AS first_net, first(acc_worth ORDER BY row_id) AS first_acc,
    last(net_worth ORDER BY row_id) AS last_net, last(acc_worth ORDER BY row_id) AS last_acc
FROM nav_history
GROUP BY category, fund, nav_date
HAVING n_rows > 1
