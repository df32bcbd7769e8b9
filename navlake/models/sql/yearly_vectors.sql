-- Each qualifying series' centred growth on each of the last 366 days.
WITH recent AS (
    SELECT *, max(nav_date) OVER () - nav_date AS age FROM $price_points QUALIFY age < 366
), packed AS (
    SELECT category, fund, map(list(age), list(growth)) AS by_age
    FROM recent
    GROUP BY ALL
    HAVING count(growth) >= 120
), filled AS (
    SELECT category, fund, [coalesce(by_age[age], 0) FOR age IN range(366)] AS moves FROM packed
)
SELECT category, fund, [one - mean FOR one IN moves] AS centred
FROM (SELECT *, list_avg(moves) AS mean FROM filled)
WHERE list_min(moves) < list_max(moves)
