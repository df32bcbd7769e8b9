SELECT update_id, category, fund, nav_date, net_worth, acc_worth,
    (sent_market_date - nav_date)::INTEGER AS lag_days
FROM $dated_updates JOIN $listed_series USING (fund)
WHERE is_valid
