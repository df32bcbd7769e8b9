WITH positions AS (
    SELECT file_id, fund, len(acc_worths) AS acc_points, unnest(range(len(dates))) AS point_no,
        unnest(dates) AS nav_date, unnest(times) AS unit_time,
        unnest(acc_times[:len(dates)]) AS acc_time, unnest(acc_worths[:len(dates)]) AS acc_worth
    FROM $decoded_files
    WHERE defect IS NULL
), judged AS (
    SELECT *, point_no < acc_points AND acc_time IS DISTINCT FROM unit_time AS is_off FROM positions
)
SELECT file_id, fund, count(*) AS unit_points, acc_points, count(*) - count(acc_worth) AS to_repair,
    count(*) FILTER (is_off) AS misaligned, min(nav_date) FILTER (is_off) AS first_misaligned
FROM judged
GROUP BY ALL
