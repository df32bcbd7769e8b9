WITH repaired AS $impute_acc_nav, runs AS (
    SELECT category, fund, anchor_date, min(nav_date) AS start_date, max(nav_date) AS end_date,
        count(*) AS n_repaired,
        arg_max(net_worth, nav_date) AS last_net, arg_max(acc_worth, nav_date) AS last_acc
    FROM repaired WHERE imputed GROUP BY ALL
)
SELECT runs.* EXCLUDE (last_net, last_acc), nav_date AS resumed_on,
    acc_worth - (last_acc + net_worth - last_net) AS missed
FROM runs ASOF LEFT JOIN repaired
    ON repaired.category = runs.category AND repaired.fund = runs.fund AND end_date < nav_date
