WITH incoming AS (FROM $winning_updates JOIN $listed_series USING (fund))
SELECT category, fund, nav_date,
    coalesce(incoming.net_worth, held.net_worth) AS net_worth,
    coalesce(incoming.acc_worth, held.acc_worth) AS acc_worth,
    CASE WHEN held.fund IS NULL THEN 'inserted'
        WHEN coalesce(incoming.net_worth, held.net_worth) IS DISTINCT FROM held.net_worth
            OR coalesce(incoming.acc_worth, held.acc_worth) IS DISTINCT FROM held.acc_worth
        THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM $current_prices held FULL JOIN incoming USING (category, fund, nav_date)
