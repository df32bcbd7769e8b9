WITH metrics AS $metrics_full_load
SELECT category, fund, nav_date, COLUMNS('ret_') FROM $peer_ranks WHERE ret_7d_rank IS NOT NULL
