SELECT file_id, unnest(range(len(dates)))::INTEGER AS point_no, fund, unnest(dates) AS nav_date,
    unnest(net_worths) AS net_worth, unnest(acc_worths[:len(dates)]) AS acc_worth
FROM $decoded_files
WHERE defect IS NULL
