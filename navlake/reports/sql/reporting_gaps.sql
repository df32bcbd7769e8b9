WITH numbered AS (
    SELECT DISTINCT category, fund, nav_date,
        dense_rank() OVER (PARTITION BY category ORDER BY nav_date) AS day_no
    FROM nav_history
)
SELECT category, fund, nav_date AS last_seen, lead(nav_date) OVER by_date AS next_seen,
    (next_seen - last_seen)::INTEGER AS calendar_days,
    lead(day_no) OVER by_date - day_no - 1 AS missed_days
FROM numbered
WINDOW by_date AS (PARTITION BY category, fund ORDER BY nav_date)
QUALIFY missed_days > 0
