WITH priced AS (FROM $current_prices WHERE net_worth IS NOT NULL)
SELECT category, fund, nav_date, priced.net_worth,
    coalesce(priced.acc_worth, known.acc_worth + (priced.net_worth - known.net_worth),
        priced.net_worth) AS acc_worth,
    priced.acc_worth IS NULL AS imputed,
    if(imputed, known.nav_date, NULL) AS anchor_date
FROM priced ASOF LEFT JOIN (FROM priced WHERE acc_worth IS NOT NULL) known
    USING (category, fund, nav_date)
