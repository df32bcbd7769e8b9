WITH earlier AS $earlier_history,
first_returns AS (WITH nav_history AS (FROM earlier) FROM $trailing_returns),
repairs AS (FROM $trailing_returns EXCEPT FROM first_returns)
SELECT repairs.*, if(first_returns.fund IS NULL, 'inserted', 'updated') AS outcome
FROM repairs LEFT JOIN first_returns USING (category, fund, nav_date)
