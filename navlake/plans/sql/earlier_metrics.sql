-- The metrics as a full load at the cutoff gave them.
WITH earlier AS $earlier_history
SELECT * FROM (WITH nav_history AS (FROM earlier) FROM $metrics_full_load)
