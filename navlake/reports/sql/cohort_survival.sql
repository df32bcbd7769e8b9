WITH lives AS (
    SELECT category, year(first_date)::INTEGER AS cohort_year, days_behind > 30 AS is_closed,
        (watermark - first_date) // 365 AS final_age
    FROM $fund_watermarks
), ages AS (
    SELECT category, cohort_year, age, count(*) AS n_at_risk,
        count(*) FILTER (is_closed AND age = final_age) AS n_closed
    FROM (SELECT *, unnest(range(final_age + 1))::INTEGER AS age FROM lives)
    GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk)
    OVER (PARTITION BY category, cohort_year ORDER BY age) AS survival
FROM ages
