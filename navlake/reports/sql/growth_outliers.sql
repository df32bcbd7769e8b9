WITH centred AS (
    SELECT *, growth - median(growth) OVER (PARTITION BY category, fund) AS deviation,
        median(growth) OVER (PARTITION BY category, nav_date) AS peer_median
    FROM $price_points
)
SELECT category, fund, nav_date, growth,
    deviation / nullif(median(abs(deviation)) OVER (PARTITION BY category, fund), 0) AS score,
    peer_median
FROM centred
QUALIFY abs(score) > 10
