WITH points AS $price_points, purchases AS (
    SELECT category, fund, acc_worth AS price, horizon, nav_date + horizon AS nav_date
    FROM (SELECT *, unnest([7, 30, 90, 180, 270, 366]) AS horizon FROM points)
    WHERE last_date - nav_date >= horizon
), outcomes AS (
    SELECT category, fund, horizon, (acc_worth - price) / price AS outcome
    FROM purchases ASOF JOIN points USING (category, fund, nav_date)
)
SELECT category, fund, horizon, count(*) AS n_purchases, avg((outcome > 0)::INT) AS win_share,
    min(outcome) AS worst, median(outcome) AS middle, max(outcome) AS best
FROM outcomes
GROUP BY ALL
