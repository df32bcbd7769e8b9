WITH cases AS (
    SELECT category,
        ceil(4 * count(*) OVER (alike ORDER BY ret_q2) / count(*) OVER alike)::INT AS from_quartile,
        ceil(4 * count(*) OVER (alike ORDER BY ret_90d) / count(*) OVER alike)::INT AS to_quartile
    FROM $point_returns
    WHERE ret_q2 IS NOT NULL
    WINDOW alike AS (PARTITION BY category, nav_date)
)
SELECT category, from_quartile, to_quartile, count(*) AS n_cases,
    count(*) / sum(count(*)) OVER (PARTITION BY category, from_quartile) AS case_share
FROM cases
GROUP BY category, from_quartile, to_quartile
