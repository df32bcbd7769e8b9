SELECT category, nav_date, metric[5:-2]::INTEGER AS horizon, count(*) AS peers, min(amount) AS low,
    quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS mid,
    quantile_cont(amount, 0.75) AS q3, max(amount) AS high
FROM $point_returns UNPIVOT (amount FOR metric IN (COLUMNS('ret_\d')))
GROUP BY ALL
