WITH nav AS (
    SELECT category, fund, nav_date, acc_worth, 0 AS growth
    FROM (
        FROM $current_prices
        UNION ALL BY NAME
        FROM $dated_updates JOIN $listed_series USING (fund)
        WHERE is_valid AND acc_worth IS NOT NULL
    )
    QUALIFY row_number()
        OVER (PARTITION BY category, fund, nav_date ORDER BY update_id DESC NULLS LAST) = 1
), ends AS (SELECT category, max(nav_date) AS history_end FROM nav_history GROUP BY category)
SELECT category, fund, nav_date, ret_30d, count(*) OVER by_return AS ret_rank,
    cume_dist() OVER by_return AS ret_pct
FROM $calendar_metrics LEFT JOIN ends USING (category)
WHERE ret_30d IS NOT NULL AND (nav_date <= history_end) IS NOT TRUE
WINDOW by_return AS (PARTITION BY category, nav_date ORDER BY ret_30d)
