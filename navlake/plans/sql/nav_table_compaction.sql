WITH copies AS (SELECT category, fund, nav_date, count(*) AS n FROM nav_history GROUP BY ALL)
SELECT category, year(nav_date)::INTEGER AS nav_year, count(*) AS n_rows,
    count(DISTINCT fund) AS n_funds, min(nav_date) AS first_date, max(nav_date) AS last_date,
    count(*) - count(acc_worth) AS n_null_acc, sum(net_worth) AS net_sum,
    sum(n - 1)::BIGINT AS n_removed
FROM $current_prices JOIN copies USING (category, fund, nav_date)
GROUP BY ALL
