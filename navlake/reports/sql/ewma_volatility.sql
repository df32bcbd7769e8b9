WITH RECURSIVE moves AS MATERIALIZED (FROM $price_points WHERE growth IS NOT NULL), steps AS (
    SELECT category, fund, nav_date, point_no, growth, growth * growth AS v, NULL::DOUBLE AS before
    FROM moves WHERE point_no = 2
    UNION ALL
    SELECT category, fund, moves.nav_date, moves.point_no, moves.growth,
        0.94 * v + 0.06 * moves.growth * moves.growth, v
    FROM steps JOIN moves USING (category, fund)
    WHERE moves.point_no = steps.point_no + 1
)
SELECT category, fund, nav_date, growth, sqrt(v) AS volatility,
    growth / nullif(sqrt(before), 0) AS surprise
FROM steps
