WITH pairs AS (
    SELECT fund, file_id, lag(file_id) OVER by_time AS previous_file_id,
        greatest(dates[1], lag(dates[1]) OVER by_time) AS span_start,
        least(dates[-1], lag(dates[-1]) OVER by_time) AS span_end
    FROM $decoded_files
    WHERE defect IS NULL
    WINDOW by_time AS (PARTITION BY fund ORDER BY fetched_at, file_id)
    QUALIFY previous_file_id IS NOT NULL
), sides AS (SELECT *, unnest([previous_file_id, file_id]) AS side_id FROM pairs)
SELECT sides.file_id, nav_date, sides.fund, previous_file_id,
    max(net_worth) FILTER (side_id = previous_file_id) AS old_worth,
    max(net_worth) FILTER (side_id != previous_file_id) AS new_worth,
    CASE WHEN new_worth IS NULL THEN 'withdrawn'
        WHEN old_worth IS NULL THEN 'backfilled' ELSE 'changed' END AS outcome
FROM sides JOIN $payload_points points ON points.file_id = side_id
WHERE nav_date BETWEEN span_start AND span_end
GROUP BY sides.file_id, nav_date, sides.fund, previous_file_id
HAVING old_worth IS DISTINCT FROM new_worth
