WITH leaders AS (
    SELECT category, nav_date,
        (row_number() OVER (PARTITION BY category, nav_date ORDER BY ret_30d DESC, fund))::INTEGER
            AS place,
        fund, ret_30d
    FROM $point_returns
    WHERE is_ranking_day AND ret_30d IS NOT NULL
    QUALIFY place <= 10
)
SELECT leaders.*, earlier.place AS previous_place
FROM leaders LEFT JOIN leaders earlier
    ON earlier.category = leaders.category AND earlier.fund = leaders.fund
    AND date_diff('month', earlier.nav_date, leaders.nav_date) = 1
