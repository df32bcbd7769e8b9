-- The metrics of `nav` that a load keeps: active series, after the start date and the warm-up.
WITH active AS (
    SELECT category, fund FROM nav QUALIFY nav_date = max(nav_date) OVER (PARTITION BY category)
)
SELECT * FROM $calendar_metrics SEMI JOIN active USING (category, fund)
WHERE nav_date > DATE '2015-01-01' AND var_7d IS NOT NULL
