SELECT update_id, fund, nav_date, deliveries,
    CASE WHEN fund IS NULL OR nav_ms IS NULL THEN 'missing_key'
        WHEN NOT is_valid THEN 'bad_price'
        WHEN fund NOT IN (SELECT fund FROM $listed_series) THEN 'unlisted'
        WHEN update_id NOT IN (SELECT update_id FROM $winning_updates) THEN 'superseded'
        ELSE 'accepted' END AS verdict
FROM $dated_updates
