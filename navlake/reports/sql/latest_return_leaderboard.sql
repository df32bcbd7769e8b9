WITH today AS (
    SELECT category, fund, nav_date, ret_30d FROM $trailing_returns
    QUALIFY nav_date = max(nav_date) OVER (PARTITION BY category)
), fund_names AS (SELECT fund, min(fund_name) AS fund_name FROM fund_list GROUP BY fund)
SELECT category, fund, fund_name, nav_date, ret_30d, count(ret_30d) OVER alike AS peers,
    if(ret_30d IS NULL, NULL, count(ret_30d) OVER (alike ORDER BY ret_30d)) AS ret_rank,
    ret_rank / peers AS ret_pct
FROM today LEFT JOIN fund_names USING (fund)
WINDOW alike AS (PARTITION BY category)
