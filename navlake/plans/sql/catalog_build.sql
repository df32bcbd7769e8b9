SELECT fund, fund_name, fund_type
FROM $valid_entries
WHERE fetched_on = (SELECT max(fetched_on) FROM catalog_files)
