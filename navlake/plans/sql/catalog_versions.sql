WITH held AS $valid_entries, runs AS (
    SELECT *, dense_rank() OVER (ORDER BY fetched_on)
        - row_number() OVER (PARTITION BY fund, fund_name, fund_type ORDER BY fetched_on) AS run
    FROM held
), versions AS (
    SELECT fund, fund_name, fund_type, min(fetched_on) AS valid_from,
        max(fetched_on) AS last_held, count(*) AS n_downloads
    FROM runs GROUP BY fund, fund_name, fund_type, run
)
SELECT fund, fund_name, fund_type, valid_from,
    (SELECT min(fetched_on) FROM held WHERE fetched_on > last_held) AS valid_to, n_downloads
FROM versions
