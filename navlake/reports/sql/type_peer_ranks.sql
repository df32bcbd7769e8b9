WITH typed AS (
    SELECT DISTINCT category, fund, fund_type FROM fund_list JOIN fund_types USING (fund_type)
)
SELECT fund_type, fund, nav_date, ret_90d, count(*) OVER alike AS peers,
    count(*) OVER (alike ORDER BY ret_90d) AS type_rank,
    cume_dist() OVER (alike ORDER BY ret_90d) AS type_pct
FROM $point_returns JOIN typed USING (category, fund)
WHERE ret_90d IS NOT NULL
WINDOW alike AS (PARTITION BY fund_type, nav_date)
