-- The tables after a first load and one uninterrupted refresh.
WITH fund_list AS $catalog_build,
first_files AS (FROM nav_files WHERE fetched_at < TIMESTAMP '2019-12-16'),
first_nav AS (WITH nav_files AS (FROM first_files) FROM $nav_full_load),
first_metrics AS (WITH nav AS (FROM first_nav) FROM $active_metrics),
added_nav AS (WITH nav_history AS (FROM first_nav) FROM $nav_update),
all_nav AS (FROM first_nav UNION ALL FROM added_nav),
marks AS (SELECT category, fund, max(nav_date) AS watermark FROM first_metrics GROUP BY ALL),
all_metrics AS (
    FROM first_metrics
    UNION ALL
    SELECT * EXCLUDE (watermark)
    FROM (WITH nav AS (FROM all_nav) FROM $active_metrics) LEFT JOIN marks USING (category, fund)
    WHERE nav_date > coalesce(watermark, DATE '2015-01-01')
), written AS (
    SELECT 'nav' AS table_name, category, fund, nav_date FROM all_nav
    UNION ALL
    SELECT unnest(['variances', 'positive_rates', 'variance_ranks']), category, fund, nav_date
    FROM all_metrics
    UNION ALL
    SELECT unnest(['returns', 'return_ranks']), category, fund, nav_date
    FROM all_metrics WHERE ret_7d IS NOT NULL
)
SELECT table_name, category, count(*) AS n_rows, count(DISTINCT fund) AS n_funds,
    min(nav_date) AS first_date, max(nav_date) AS last_date,
    count(*) - count(DISTINCT (fund, nav_date)) AS repeated_keys
FROM written
GROUP BY ALL
