WITH known AS (
    SELECT category, fund, bool_or(nav_date IS NULL) AS is_listed, max(nav_date) AS watermark,
        max(max(nav_date)) OVER (PARTITION BY category) AS latest_date
    FROM (FROM $listed_series UNION ALL BY NAME SELECT category, fund, nav_date FROM nav_history)
    GROUP BY category, fund
)
SELECT category, latest_date, count(*) FILTER (is_listed) AS n_listed, count(watermark) AS n_stored,
    count(*) FILTER (watermark = latest_date) AS n_active,
    count(*) - n_stored AS n_never_loaded, count(*) - n_listed AS n_unlisted
FROM known
GROUP BY category, latest_date
