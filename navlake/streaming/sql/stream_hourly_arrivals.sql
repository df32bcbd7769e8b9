SELECT sent_at::DATE AS sent_on, hour(sent_at)::INTEGER AS sent_hour, count(*) AS n_updates,
    count(*) FILTER (NOT is_valid) AS n_invalid, count(DISTINCT fund) FILTER (is_valid) AS n_funds,
    count(*) FILTER (is_valid AND sent_market_date - nav_date > 1) AS n_late
FROM $dated_updates
GROUP BY ALL
