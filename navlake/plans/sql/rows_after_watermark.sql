-- The repaired prices and growth that the `chosen` files give after their series' watermarks.
WITH raw AS (
    SELECT category, fund, file_id, watermark, unnest(dates) AS nav_date,
        unnest(net_worths) AS net_worth, unnest(acc_worths[:len(dates)]) AS given
    FROM chosen WHERE defect IS NULL
), anchored AS (
    SELECT *, last_value(given IGNORE NULLS) OVER by_date AS known_acc,
        last_value(if(given IS NULL, NULL, net_worth) IGNORE NULLS) OVER by_date AS known_net
    FROM raw
    WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
), repaired AS (
    SELECT *, coalesce(given, known_acc + (net_worth - known_net), net_worth) AS acc_worth
    FROM anchored
)
SELECT category, fund, nav_date, file_id, net_worth, acc_worth,
    CASE WHEN row_number() OVER by_date = 1 THEN 0
        ELSE (acc_worth - lag(acc_worth) OVER by_date) / nullif(lag(net_worth) OVER by_date, 0)
    END AS growth
FROM repaired
WHERE nav_date >= watermark
WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
QUALIFY nav_date > watermark
