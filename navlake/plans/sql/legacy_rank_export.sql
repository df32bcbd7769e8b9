WITH metrics AS $metrics_full_load, cells AS (
    SELECT *, split_part(name, '_', 2) AS span,
        if(name LIKE 'ret%', 'earn', 'var') AS kind,
        if(name LIKE '%pct', '_rate', '_rank') AS ending
    FROM (SELECT *, ret_7d_rank IS NOT NULL AS has_week FROM $peer_ranks)
        UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS('^(ret|var)_')))
)
SELECT category || '_' || kind || '_rank' AS table_name,
    coalesce(
        MAP {'q2': 'second', 'q3': 'third', 'q4': 'fourth'}[span] || '_increase',
        rtrim(span, 'd') || 'days_' || kind
    ) || ending AS column_name,
    count(*) AS n_rows, max(nav_date)::VARCHAR AS last_date,
    count(amount) AS n_values, min(amount) AS min_value, max(amount) AS max_value
FROM cells
WHERE has_week OR kind = 'var'
GROUP BY ALL
