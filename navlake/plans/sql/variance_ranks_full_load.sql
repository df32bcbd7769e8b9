WITH metrics AS $metrics_full_load
SELECT category, fund, nav_date, COLUMNS('var_') FROM $peer_ranks
