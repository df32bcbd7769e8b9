WITH calendar AS (
    SELECT category, fund,
        min(nav_date) + unnest(range(max(nav_date) - min(nav_date) + 1))::INTEGER AS month_end
    FROM nav_history GROUP BY category, fund
), best AS (
    SELECT ends.category, ends.fund, month_end,
        max({'day': nav_date, 'id': row_id, 'worth': acc_worth})
            FILTER (loaded_at::DATE <= month_end) AS known,
        max({'day': nav_date, 'id': row_id, 'worth': acc_worth}) AS settled
    FROM (FROM calendar WHERE month_end = last_day(month_end)) ends
    LEFT JOIN nav_history history ON history.category = ends.category AND history.fund = ends.fund
        AND nav_date <= month_end AND acc_worth IS NOT NULL
    GROUP BY ALL
)
SELECT category, fund, month_end, known.day AS known_date, known.worth AS known_worth,
    settled.day AS final_date, settled.worth AS final_worth,
    known_date IS DISTINCT FROM final_date OR known_worth IS DISTINCT FROM final_worth AS revised
FROM best
