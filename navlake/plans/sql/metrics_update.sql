WITH marks AS (SELECT category, fund, max(nav_date) AS watermark FROM $earlier_metrics GROUP BY ALL)
SELECT * EXCLUDE (watermark)
FROM $metrics_full_load LEFT JOIN marks USING (category, fund)
WHERE nav_date > coalesce(watermark, DATE '2015-01-01')
