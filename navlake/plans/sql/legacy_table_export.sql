WITH cells AS (
    SELECT *, left(metric, 3) AS kind, metric[5:] AS span
    FROM (SELECT *, ret_7d IS NOT NULL AS has_week FROM $metrics_full_load)
        UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS('^(ret|var|pos)_')))
)
SELECT category || MAP {'ret': '_earn', 'var': '_var', 'pos': '_positive_rate'}[kind] AS table_name,
    coalesce(
        MAP {'q2': 'second', 'q3': 'third', 'q4': 'fourth'}[span] || '_increase',
        rtrim(span, 'd') || 'days_' || MAP {'ret': 'earn', 'var': 'var', 'pos': 'rate'}[kind]
    ) AS column_name,
    count(*) AS n_rows, max(nav_date)::VARCHAR AS last_date,
    count(amount) AS n_values, min(amount) AS min_value, max(amount) AS max_value
FROM cells
WHERE has_week OR kind != 'ret'
GROUP BY ALL
