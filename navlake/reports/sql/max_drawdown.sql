WITH falls AS (
    SELECT *, max(acc_worth) OVER (PARTITION BY category, fund ORDER BY nav_date) AS peak,
        (peak - acc_worth) / peak AS drawdown
    FROM $price_points
), troughs AS (
    SELECT category, fund, nav_date AS trough_date, peak AS lost_peak
    FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY category, fund ORDER BY drawdown DESC, nav_date) = 1
)
SELECT category, fund, max(drawdown) AS max_drawdown,
    max(nav_date) FILTER (nav_date < trough_date AND acc_worth = lost_peak) AS peak_date,
    trough_date,
    min(nav_date) FILTER (nav_date > trough_date AND acc_worth >= lost_peak) AS recovery_date,
    arg_max(drawdown, nav_date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (category, fund)
GROUP BY ALL
