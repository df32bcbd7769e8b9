-- Each fund once per category that lists it.
SELECT DISTINCT category, fund
FROM fund_list JOIN fund_types USING (fund_type)
WHERE category IS NOT NULL
