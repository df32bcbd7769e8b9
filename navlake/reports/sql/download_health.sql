WITH judged AS (
    SELECT *, [unit_text, acc_text] = lag([unit_text, acc_text])
        OVER (PARTITION BY fund, defect ORDER BY fetched_at, file_id) AS is_same
    FROM $decoded_files
)
SELECT fetched_at::DATE AS fetched_on, count(*) AS n_files, count(DISTINCT fund) AS n_funds,
    count(*) FILTER (defect = 'no_payload') AS n_failed,
    count(*) FILTER (defect != 'no_payload') AS n_unsound,
    count(*) FILTER (defect IS NULL AND is_same) AS n_unchanged,
    count(*) FILTER (defect IS NULL AND is_same IS NOT TRUE) AS n_new
FROM judged
GROUP BY ALL
