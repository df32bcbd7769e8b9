WITH paused AS (
    SELECT fund, file_id, fetched_at, payload IS NULL AS failed,
        fetched_at - lag(fetched_at) OVER (PARTITION BY fund ORDER BY fetched_at, file_id) AS pause
    FROM nav_files
), bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE)
        OVER (PARTITION BY fund ORDER BY fetched_at, file_id) AS burst
    FROM paused
)
SELECT first(file_id ORDER BY fetched_at, file_id) AS first_file_id, fund,
    last(file_id ORDER BY fetched_at, file_id) AS last_file_id,
    count(*) AS n_files, count(*) FILTER (failed) AS n_failed,
    date_sub('second', min(fetched_at), max(fetched_at)) AS span_seconds,
    last(failed ORDER BY fetched_at, file_id) AS gave_up
FROM bursts
GROUP BY fund, burst
