-- Every calendar day of each series in `nav`, from its first date to its category's latest.
WITH spans AS (
    SELECT category, fund, min(nav_date) AS first_date,
        max(max(nav_date)) OVER (PARTITION BY category) AS latest
    FROM nav GROUP BY category, fund
), calendar AS (
    SELECT category, fund, first_date + unnest(range(latest - first_date + 1))::INTEGER AS nav_date
    FROM spans
)
SELECT category, fund, nav_date, nav.nav_date IS NOT NULL AS observed,
    last_value(acc_worth IGNORE NULLS) OVER by_date AS worth,
    coalesce(growth, 0) AS day_growth,
    row_number() OVER by_date - 1 AS age
FROM calendar LEFT JOIN nav USING (category, fund, nav_date)
WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
