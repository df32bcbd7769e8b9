-- The distinct valid catalog rows of each download.
SELECT DISTINCT fetched_on, fund, fund_name, fund_type
FROM $decoded_entries JOIN fund_types USING (type_label)
WHERE fund IS NOT NULL AND NOT contains(fund_name, '后端')
