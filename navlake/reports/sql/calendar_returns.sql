WITH points AS $price_points, periods AS (
    SELECT category, fund, period_kind, date_trunc(period_kind, nav_date)::DATE AS period_start,
        count(*) AS n_points, max(nav_date) AS close_date,
        arg_max(acc_worth, nav_date) AS close_worth,
        min(acc_worth) AS low_worth, max(acc_worth) AS high_worth
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM points)
    GROUP BY ALL
)
SELECT periods.*, (close_worth - acc_worth) / acc_worth AS period_return
FROM periods ASOF LEFT JOIN points
    ON points.category = periods.category AND points.fund = periods.fund AND period_start > nav_date
