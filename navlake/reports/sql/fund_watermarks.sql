SELECT category, fund, min(nav_date) AS first_date, max(nav_date) AS watermark,
    count(DISTINCT nav_date) AS n_dates, count(*) AS n_rows,
    max(max(nav_date)) OVER (PARTITION BY category) AS category_latest,
    (category_latest - watermark)::INTEGER AS days_behind, days_behind = 0 AS active
FROM nav_history
GROUP BY category, fund
